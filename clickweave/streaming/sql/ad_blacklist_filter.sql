-- Clicks let through by the blacklist (bans apply after their batch).
WITH p AS (SELECT msg_offset, msg_ts, string_split(value, ' ') AS f FROM ad_click_log WHERE value IS NOT NULL),
c AS (
    SELECT msg_offset, msg_ts, epoch_ms(CAST(f[1] AS BIGINT)) AS click_ts, CAST(epoch_ms(CAST(f[1] AS BIGINT)) AS DATE) AS click_date,
        f[2] AS province, f[3] AS city, CAST(f[4] AS BIGINT) AS user_id, CAST(f[5] AS BIGINT) AS ad_id,
        CAST(floor((epoch_us(msg_ts) - epoch_us(TIMESTAMPTZ '2024-03-01 00:00:00+00')) / 5000000) AS BIGINT) AS batch
    FROM p
    WHERE len(f) = 5 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
        AND regexp_full_match(f[5], '-?[0-9]+') AND abs(TRY_CAST(f[1] AS BIGINT)) <= 253402300799999
        AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
), per AS (SELECT click_date, user_id, ad_id, batch, count(*) AS n FROM c GROUP BY ALL),
run AS (SELECT *, sum(n) OVER (PARTITION BY click_date, user_id, ad_id ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM per),
bans AS (SELECT user_id, min(batch) AS ban_batch FROM run WHERE cum >= 100 GROUP BY user_id),
kept AS (SELECT c.* FROM c LEFT JOIN bans b ON c.user_id = b.user_id WHERE b.ban_batch IS NULL OR c.batch <= b.ban_batch)
SELECT msg_offset, click_ts, click_date, province, city, user_id, ad_id FROM kept
