-- Clicks, orders, payments and distinct users for each choice of date, area and category.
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
    QUALIFY row_number() OVER (PARTITION BY action_id) = 1
), lists AS (
    SELECT action_ts, user_id, city_id, 'click' AS kind, [click_category_id] AS ids FROM rows WHERE click_category_id IS NOT NULL
    UNION ALL SELECT action_ts, user_id, city_id, 'order', order_category_ids FROM rows
    UNION ALL SELECT action_ts, user_id, city_id, 'pay', pay_category_ids FROM rows
), mentions AS (SELECT CAST(action_ts AS DATE) AS event_date, user_id, city_id, kind, unnest(ids) AS category_id FROM lists)
SELECT grouping(event_date) = 0 AS by_date, grouping(area) = 0 AS by_area, grouping(category_id) = 0 AS by_category, event_date, area, category_id,
    count(*) FILTER (WHERE kind = 'click') AS clicks, count(*) FILTER (WHERE kind = 'order') AS orders, count(*) FILTER (WHERE kind = 'pay') AS pays,
    count(DISTINCT user_id) AS users
FROM mentions LEFT JOIN city_info USING (city_id)
GROUP BY CUBE (event_date, area, category_id)
