-- Clicks, orders, payments and rates per product.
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
),
c AS (
    SELECT product_id, count(*) FILTER (WHERE kind = 0) AS clicks, count(*) FILTER (WHERE kind = 1) AS orders,
        count(*) FILTER (WHERE kind = 2) AS pays
    FROM (
        SELECT click_product_id AS product_id, 0 AS kind FROM rows WHERE click_product_id IS NOT NULL
        UNION ALL SELECT unnest(order_product_ids), 1 FROM rows
        UNION ALL SELECT unnest(pay_product_ids), 2 FROM rows
    ) GROUP BY product_id
)
SELECT c.product_id, p.product_name, clicks, orders, pays, CASE WHEN clicks = 0 THEN NULL ELSE ((200 * orders + clicks) // (2 * clicks)) / 100.0 END AS order_rate,
    CASE WHEN orders = 0 THEN NULL ELSE ((200 * pays + orders) // (2 * orders)) / 100.0 END AS pay_rate
FROM c LEFT JOIN product_info p ON c.product_id = p.product_id
