-- Canonical name and code of each province by the first matching prefix.
WITH p AS (SELECT msg_offset, msg_ts, string_split(value, ' ') AS f FROM ad_click_log WHERE value IS NOT NULL),
c AS (
    SELECT msg_offset, msg_ts, epoch_ms(CAST(f[1] AS BIGINT)) AS click_ts, CAST(epoch_ms(CAST(f[1] AS BIGINT)) AS DATE) AS click_date,
        f[2] AS province, f[3] AS city, CAST(f[4] AS BIGINT) AS user_id, CAST(f[5] AS BIGINT) AS ad_id,
        CAST(floor((epoch_us(msg_ts) - epoch_us(TIMESTAMPTZ '2024-03-01 00:00:00+00')) / 5000000) AS BIGINT) AS batch
    FROM p
    WHERE len(f) = 5 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
        AND regexp_full_match(f[5], '-?[0-9]+') AND abs(TRY_CAST(f[1] AS BIGINT)) <= 253402300799999
        AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
)
SELECT DISTINCT province,
    CASE WHEN starts_with(province, 'Orv') THEN 'Orvane' WHEN starts_with(province, 'Kal') THEN 'Kaldria'
         WHEN starts_with(province, 'Ves') THEN 'Vessmoor' WHEN starts_with(province, 'Ith') THEN 'Ithmere'
         WHEN starts_with(province, 'Nor') THEN 'Norrath' WHEN starts_with(province, 'Pel') THEN 'Pellun'
         WHEN starts_with(province, 'Za') THEN 'Zarkand' WHEN starts_with(province, 'Z') THEN 'Zone' END AS canonical_name,
    CASE WHEN starts_with(province, 'Orv') THEN 11 WHEN starts_with(province, 'Kal') THEN 12
         WHEN starts_with(province, 'Ves') THEN 13 WHEN starts_with(province, 'Ith') THEN 14
         WHEN starts_with(province, 'Nor') THEN 15 WHEN starts_with(province, 'Pel') THEN 16
         WHEN starts_with(province, 'Za') THEN 17 WHEN starts_with(province, 'Z') THEN 99 END AS code
FROM c
