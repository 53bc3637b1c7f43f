-- Searches per phrase, and how many led to a product click before the session's next search.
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
), steps AS (
    SELECT *, lower(trim(search_keyword, ' ')) AS phrase, coalesce(trim(search_keyword, ' ') <> '', false) AS is_search,
        row_number() OVER (PARTITION BY session_id ORDER BY action_ts, action_id) AS step
    FROM rows
), searches AS (
    SELECT s.session_id, s.step, s.phrase, s.action_ts,
        (SELECT min(n.step) FROM steps n WHERE n.session_id = s.session_id AND n.step > s.step AND n.is_search) AS next_search,
        (SELECT min(c.step) FROM steps c WHERE c.session_id = s.session_id AND c.step > s.step AND c.click_product_id IS NOT NULL) AS next_click
    FROM steps s WHERE s.is_search
), waits AS (
    SELECT s.*, CASE WHEN next_search IS NULL OR next_click <= next_search THEN epoch_us(c.action_ts) - epoch_us(s.action_ts) END AS wait
    FROM searches s LEFT JOIN steps c ON c.session_id = s.session_id AND c.step = s.next_click
)
SELECT phrase, count(*) AS searches, count(DISTINCT session_id) AS sessions, count(wait) AS answered,
    ((200 * count(wait) + count(*)) // (2 * count(*))) / 100.0 AS click_rate, avg(wait) / 1e6 AS mean_seconds
FROM waits GROUP BY phrase
