-- Session statistics per UTC start date.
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
),
counts AS (
    SELECT CAST(start_time AS DATE) AS start_date, count(*) AS session_count,
        count(*) FILTER (WHERE visit_length BETWEEN 1 AND 3) AS time_1s_3s,
        count(*) FILTER (WHERE visit_length BETWEEN 4 AND 6) AS time_4s_6s,
        count(*) FILTER (WHERE visit_length BETWEEN 7 AND 9) AS time_7s_9s,
        count(*) FILTER (WHERE visit_length BETWEEN 10 AND 30) AS time_10s_30s,
        count(*) FILTER (WHERE visit_length BETWEEN 31 AND 60) AS time_30s_60s,
        count(*) FILTER (WHERE visit_length BETWEEN 61 AND 180) AS time_1m_3m,
        count(*) FILTER (WHERE visit_length BETWEEN 181 AND 600) AS time_3m_10m,
        count(*) FILTER (WHERE visit_length BETWEEN 601 AND 1800) AS time_10m_30m,
        count(*) FILTER (WHERE visit_length >= 1801) AS time_30m,
        count(*) FILTER (WHERE step_length BETWEEN 1 AND 3) AS step_1_3,
        count(*) FILTER (WHERE step_length BETWEEN 4 AND 6) AS step_4_6,
        count(*) FILTER (WHERE step_length BETWEEN 7 AND 9) AS step_7_9,
        count(*) FILTER (WHERE step_length BETWEEN 10 AND 30) AS step_10_30,
        count(*) FILTER (WHERE step_length BETWEEN 31 AND 60) AS step_30_60,
        count(*) FILTER (WHERE step_length >= 61) AS step_60
    FROM enriched GROUP BY 1
)
SELECT start_date, session_count,
    CASE WHEN session_count = 0 THEN NULL ELSE ((200 * time_1s_3s + session_count) // (2 * session_count)) / 100.0 END AS time_1s_3s,
    CASE WHEN session_count = 0 THEN NULL ELSE ((200 * time_4s_6s + session_count) // (2 * session_count)) / 100.0 END AS time_4s_6s,
    CASE WHEN session_count = 0 THEN NULL ELSE ((200 * time_7s_9s + session_count) // (2 * session_count)) / 100.0 END AS time_7s_9s,
    CASE WHEN session_count = 0 THEN NULL ELSE ((200 * time_10s_30s + session_count) // (2 * session_count)) / 100.0 END AS time_10s_30s,
    CASE WHEN session_count = 0 THEN NULL ELSE ((200 * time_30s_60s + session_count) // (2 * session_count)) / 100.0 END AS time_30s_60s,
    CASE WHEN session_count = 0 THEN NULL ELSE ((200 * time_1m_3m + session_count) // (2 * session_count)) / 100.0 END AS time_1m_3m,
    CASE WHEN session_count = 0 THEN NULL ELSE ((200 * time_3m_10m + session_count) // (2 * session_count)) / 100.0 END AS time_3m_10m,
    CASE WHEN session_count = 0 THEN NULL ELSE ((200 * time_10m_30m + session_count) // (2 * session_count)) / 100.0 END AS time_10m_30m,
    CASE WHEN session_count = 0 THEN NULL ELSE ((200 * time_30m + session_count) // (2 * session_count)) / 100.0 END AS time_30m,
    CASE WHEN session_count = 0 THEN NULL ELSE ((200 * step_1_3 + session_count) // (2 * session_count)) / 100.0 END AS step_1_3,
    CASE WHEN session_count = 0 THEN NULL ELSE ((200 * step_4_6 + session_count) // (2 * session_count)) / 100.0 END AS step_4_6,
    CASE WHEN session_count = 0 THEN NULL ELSE ((200 * step_7_9 + session_count) // (2 * session_count)) / 100.0 END AS step_7_9,
    CASE WHEN session_count = 0 THEN NULL ELSE ((200 * step_10_30 + session_count) // (2 * session_count)) / 100.0 END AS step_10_30,
    CASE WHEN session_count = 0 THEN NULL ELSE ((200 * step_30_60 + session_count) // (2 * session_count)) / 100.0 END AS step_30_60,
    CASE WHEN session_count = 0 THEN NULL ELSE ((200 * step_60 + session_count) // (2 * session_count)) / 100.0 END AS step_60
FROM counts
