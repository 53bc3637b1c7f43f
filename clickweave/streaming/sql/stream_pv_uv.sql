-- Page views and distinct IPs and cookies per minute of event time.
WITH v AS (
    SELECT msg_offset, string_split(value, '|~|') AS f FROM visit_log WHERE value IS NOT NULL
),
visits AS (
    SELECT msg_offset, substr(f[1], 1, 10) AS day, try_strptime(f[1], '%Y-%m-%dT%H:%M:%S') AS event_ts, f[3] AS ip, f[5] AS cookie
    FROM v WHERE len(f) > 4 AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND try_strptime(f[1], '%Y-%m-%dT%H:%M:%S') IS NOT NULL
)
SELECT date_trunc('minute', event_ts) AS window_start, strftime(date_trunc('minute', event_ts), '%Y-%m-%d') AS day,
    count(*) AS pv, count(DISTINCT ip) AS ip_count, count(DISTINCT cookie) AS cookie_count
FROM visits GROUP BY 1, 2
