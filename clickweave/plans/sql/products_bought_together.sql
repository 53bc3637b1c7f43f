-- The ten products paid for in most of the sessions that also paid for a product.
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
), baskets AS (SELECT DISTINCT session_id, unnest(pay_product_ids) AS product_id FROM rows),
held AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS sessions
    FROM baskets a JOIN baskets b ON a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY ALL
), ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, other_id) AS rank FROM pairs)
SELECT product_id, other_id, sessions, ((200 * sessions + n) // (2 * n)) / 100.0 AS share, rank
FROM ranked JOIN held USING (product_id) WHERE rank <= 10
