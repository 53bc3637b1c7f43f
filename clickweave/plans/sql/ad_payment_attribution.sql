-- Payments credited to the ad that their user clicked last in the seven days before.
WITH clicks AS (
    WITH p AS (SELECT msg_offset, msg_ts, string_split(value, ' ') AS f FROM ad_click_log WHERE value IS NOT NULL),
    c AS (
        SELECT msg_offset, msg_ts, epoch_ms(CAST(f[1] AS BIGINT)) AS click_ts, CAST(epoch_ms(CAST(f[1] AS BIGINT)) AS DATE) AS click_date,
            f[2] AS province, f[3] AS city, CAST(f[4] AS BIGINT) AS user_id, CAST(f[5] AS BIGINT) AS ad_id,
            CAST(floor((epoch_us(msg_ts) - epoch_us(TIMESTAMPTZ '2024-03-01 00:00:00+00')) / 5000000) AS BIGINT) AS batch
        FROM p
        WHERE len(f) = 5 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
            AND regexp_full_match(f[5], '-?[0-9]+') AND abs(TRY_CAST(f[1] AS BIGINT)) <= 253402300799999
            AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
    )
    SELECT msg_offset, click_ts, click_date, province, city, user_id, ad_id FROM c
), typed AS (
    SELECT action_id, date, user_id, session_id, page_id, search_keyword, click_category_id, click_product_id, city_id,
        CASE WHEN regexp_full_match(action_time, '[0-9]+') AND TRY_CAST(action_time AS BIGINT) <= 253402300799999
            THEN epoch_ms(CAST(action_time AS BIGINT))
             WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS action_ts,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS action_date,
        list_transform(list_filter(string_split(coalesce(order_category_ids, ''), ','), lambda x: regexp_full_match(x, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(x AS BIGINT) IS NOT NULL), lambda x: CAST(x AS BIGINT)) AS order_category_ids,
        list_transform(list_filter(string_split(coalesce(order_product_ids, ''), ','), lambda x: regexp_full_match(x, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(x AS BIGINT) IS NOT NULL), lambda x: CAST(x AS BIGINT)) AS order_product_ids,
        list_transform(list_filter(string_split(coalesce(pay_category_ids, ''), ','), lambda x: regexp_full_match(x, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(x AS BIGINT) IS NOT NULL), lambda x: CAST(x AS BIGINT)) AS pay_category_ids,
        list_transform(list_filter(string_split(coalesce(pay_product_ids, ''), ','), lambda x: regexp_full_match(x, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(x AS BIGINT) IS NOT NULL), lambda x: CAST(x AS BIGINT)) AS pay_product_ids
    FROM user_visit_action
), payments AS (
    SELECT DISTINCT action_id, user_id, action_ts FROM typed
    WHERE user_id IS NOT NULL AND action_ts IS NOT NULL AND len(pay_product_ids) > 0
), credited AS (
    SELECT p.action_id, p.user_id, arg_max(c.ad_id, (c.click_ts, c.msg_offset)) AS ad_id
    FROM payments p JOIN clicks c ON c.user_id = p.user_id AND c.click_ts <= p.action_ts AND c.click_ts >= p.action_ts - INTERVAL 168 HOUR
    GROUP BY p.action_id, p.user_id
), by_ad AS (SELECT ad_id, count(*) AS payments, count(DISTINCT user_id) AS payers FROM credited GROUP BY ad_id)
SELECT ad_id, count(*) AS clicks, coalesce(any_value(payments), 0) AS payments, coalesce(any_value(payers), 0) AS payers
FROM clicks LEFT JOIN by_ad USING (ad_id) GROUP BY ad_id
