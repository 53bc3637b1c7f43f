-- Words per five-second window of arrival time.
WITH w AS (
    SELECT msg_ts, unnest(string_split(value, ' ')) AS word FROM word_feed WHERE value IS NOT NULL
)
SELECT make_timestamp(CAST(floor(epoch_us(msg_ts) / 5000000) * 5000000 AS BIGINT)) AS window_start, word, count(*) AS count
FROM w WHERE word <> '' GROUP BY 1, 2
