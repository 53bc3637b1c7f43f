-- Events per operating system and minute.
WITH e AS (
    SELECT msg_offset, value, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS ok FROM user_events
),
ev AS (
    SELECT msg_offset,
        CASE WHEN ok THEN json_extract_string(value, '$.uid') END AS uid,
        CASE WHEN ok THEN json_extract_string(value, '$.os_type') END AS os_type,
        CASE WHEN ok AND regexp_full_match(json_extract_string(value, '$.click_count'), '-?[0-9]+')
             THEN TRY_CAST(json_extract_string(value, '$.click_count') AS BIGINT) END AS click_count,
        CASE WHEN ok AND regexp_full_match(json_extract_string(value, '$.event_time'), '[0-9]+')
            AND TRY_CAST(json_extract_string(value, '$.event_time') AS BIGINT) <= 253402300799999
             THEN epoch_ms(CAST(json_extract_string(value, '$.event_time') AS BIGINT)) END AS event_ts
    FROM e
)
SELECT date_trunc('minute', event_ts) AS window_start, os_type, count(*) AS events FROM ev WHERE event_ts IS NOT NULL GROUP BY 1, 2
