-- Clicks, orders and payments per category over the actions of kept sessions.
WITH typed AS (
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
), rows AS (
    SELECT * FROM typed
    WHERE date BETWEEN '2024-03-01' AND '2024-03-30' AND session_id IS NOT NULL AND action_ts IS NOT NULL
), sessions AS (
    SELECT session_id, min(user_id) AS user_id, min(action_ts) AS start_time,
        CAST((epoch_ms(max(action_ts)) - epoch_ms(min(action_ts))) // 1000 AS BIGINT) AS visit_length,
        count(*) AS step_length,
        coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword <> ''))), []::VARCHAR[]) AS search_keywords,
        coalesce(list_sort(list_distinct(list(click_category_id))), []::BIGINT[]) AS click_category_ids
    FROM rows GROUP BY session_id
), enriched AS (
    SELECT s.*, u.age, u.professional, u.city, u.sex FROM sessions s JOIN user_info u ON s.user_id = u.user_id
), kept AS (SELECT * FROM rows WHERE session_id IN (SELECT session_id FROM enriched)), cat_counts AS (
    SELECT category_id, count(*) FILTER (WHERE kind = 0) AS click_count, count(*) FILTER (WHERE kind = 1) AS order_count,
        count(*) FILTER (WHERE kind = 2) AS pay_count
    FROM (
        SELECT click_category_id AS category_id, 0 AS kind FROM kept WHERE click_category_id IS NOT NULL
        UNION ALL SELECT unnest(order_category_ids), 1 FROM kept
        UNION ALL SELECT unnest(pay_category_ids), 2 FROM kept
    ) GROUP BY category_id
)
SELECT * FROM cat_counts
