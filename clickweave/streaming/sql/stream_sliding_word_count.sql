-- Words per 20-second window starting every 10 seconds of arrival time.
WITH w AS (
    SELECT msg_ts, unnest(string_split(value, ' ')) AS word FROM word_feed WHERE value IS NOT NULL
),
s AS (SELECT CAST(floor(epoch_us(msg_ts) / 10000000) * 10000000 AS BIGINT) AS b, word FROM w WHERE word <> ''),
x AS (SELECT b AS st, word FROM s UNION ALL SELECT b - 10000000, word FROM s)
SELECT make_timestamp(st) AS window_start, make_timestamp(st + 20000000) AS window_end, word, count(*) AS count
FROM x GROUP BY 1, 2, 3
