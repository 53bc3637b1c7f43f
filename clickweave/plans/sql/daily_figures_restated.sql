-- Actions, users and sessions of each day, over all loads and over those up to the day's own.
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
), actions AS (
    SELECT *, CAST(action_ts AS DATE) AS event_date FROM typed WHERE action_date IS NOT NULL AND action_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY action_id) = 1
)
SELECT event_date, count(*) AS actions, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
    count(*) FILTER (WHERE action_date <= event_date) AS first_actions,
    count(DISTINCT user_id) FILTER (WHERE action_date <= event_date) AS first_users,
    count(DISTINCT session_id) FILTER (WHERE action_date <= event_date) AS first_sessions, max(action_date) AS last_load
FROM actions GROUP BY event_date
