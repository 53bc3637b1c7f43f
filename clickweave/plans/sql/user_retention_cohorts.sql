-- Share of the users first seen on a date who were active again on each later date.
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
), active AS (
    SELECT DISTINCT user_id, CAST(action_ts AS DATE) AS day FROM typed WHERE user_id IS NOT NULL AND action_ts IS NOT NULL
), first_day AS (SELECT user_id, min(day) AS cohort_date FROM active GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM first_day GROUP BY cohort_date),
counts AS (
    SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_offset, count(*) AS active_users
    FROM active JOIN first_day USING (user_id) GROUP BY ALL
)
SELECT cohort_date, day_offset, cohort_users, active_users,
    ((200 * active_users + cohort_users) // (2 * cohort_users)) / 100.0 AS retention_rate
FROM counts JOIN sizes USING (cohort_date)
