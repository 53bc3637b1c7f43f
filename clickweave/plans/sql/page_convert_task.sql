-- Funnel of stored task 5 (flow 1..7 over 2024-03-01 to 2024-03-30), tagged with its id.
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
), pairs AS (
    SELECT lag(page_id) OVER (PARTITION BY session_id ORDER BY action_ts, action_id) AS from_page, page_id AS to_page FROM rows
),
steps AS (SELECT CAST(step AS INTEGER) AS step, CAST(from_page AS BIGINT) AS from_page, CAST(to_page AS BIGINT) AS to_page FROM (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, 5), (5, 5, 6), (6, 6, 7)) AS t(step, from_page, to_page)),
trans AS (
    SELECT s.step, s.from_page, s.to_page, count(p.to_page) AS pv
    FROM steps s LEFT JOIN pairs p ON p.from_page = s.from_page AND p.to_page = s.to_page
    GROUP BY s.step, s.from_page, s.to_page
), funnel AS (
    SELECT step, from_page, to_page, pv,
        CASE WHEN step = 1 THEN (SELECT count(*) FROM rows WHERE page_id = 1) ELSE lag(pv) OVER (ORDER BY step) END AS den
    FROM trans
)
SELECT CAST(5 AS BIGINT) AS task_id, step, from_page, to_page, pv, CASE WHEN den = 0 THEN NULL ELSE ((200 * pv + den) // (2 * den)) / 100.0 END AS rate FROM funnel
