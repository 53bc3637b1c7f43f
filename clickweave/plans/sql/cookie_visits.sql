-- Visits of each cookie, split where more than 30 minutes pass without a view.
WITH views AS (
    SELECT DISTINCT value, string_split(value, '|~|') AS f FROM visit_log WHERE value IS NOT NULL
), usable AS (
    SELECT f[-1] AS cookie, try_strptime(f[1], '%Y-%m-%dT%H:%M:%S') AS view_ts FROM views
    WHERE len(f) IN (5, 7) AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
), marked AS (
    SELECT *, coalesce(view_ts - lag(view_ts) OVER (PARTITION BY cookie ORDER BY view_ts) > INTERVAL 30 MINUTE, true) AS starts
    FROM usable WHERE view_ts IS NOT NULL
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY cookie ORDER BY view_ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT cookie, min(view_ts) AS visit_start, max(view_ts) AS visit_end, count(*) AS views, date_diff('second', min(view_ts), max(view_ts)) AS visit_seconds
FROM numbered GROUP BY cookie, visit
