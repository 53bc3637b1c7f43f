-- Item views classified as news, car-series, dealer or group-buy views.
WITH s AS (SELECT msg_offset, string_split(value, '&') AS f FROM item_log WHERE value IS NOT NULL),
ok AS (
    SELECT msg_offset, CAST(trim(f[1]) AS BIGINT) AS vtime, f[2] AS muid, f[3] AS uid, f[4] AS ucp, f[5] AS category,
        CAST(trim(f[6]) AS BIGINT) AS auto_sid, f[7] AS dealer, f[8] AS tuan, f[9] AS news
    FROM s WHERE len(f) >= 9 AND regexp_full_match(trim(f[1]), '-?[0-9]+') AND regexp_full_match(trim(f[6]), '-?[0-9]+')
        AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(f[6]) AS BIGINT) IS NOT NULL
),
k AS (
    SELECT *, category IS NOT NULL AND category <> 'null' AS has_cat,
        regexp_full_match(coalesce(ucp, ''), 'http://www\.autonews\.example/[0-9]{4}-[0-9]{2}-[0-9]{2}/([0-9]{9})\.html') AS article
    FROM ok
),
t AS (
    SELECT msg_offset, vtime, muid, uid,
        CASE WHEN has_cat THEN regexp_extract(ucp, 'http://www\.autonews\.example/[0-9]{4}-[0-9]{2}-[0-9]{2}/([0-9]{9})\.html', 1)
             WHEN auto_sid <> 0 THEN CAST(auto_sid AS VARCHAR)
             WHEN dealer IS NOT NULL AND dealer <> 'null' THEN dealer
             WHEN tuan IS NOT NULL AND tuan <> 'null' THEN tuan END AS item,
        CASE WHEN has_cat AND article AND regexp_full_match(category, '100000726;100000730;[0-9]{9};[0-9]{9}') THEN 'nv'
             WHEN has_cat AND article AND news IS NOT NULL AND news <> 'null' THEN 'ns'
             WHEN has_cat AND article THEN 'ne'
             WHEN has_cat THEN NULL
             WHEN auto_sid <> 0 THEN 'as'
             WHEN dealer IS NOT NULL AND dealer <> 'null' THEN 'di'
             WHEN tuan IS NOT NULL AND tuan <> 'null' THEN 'ti' END AS type
    FROM k
)
SELECT * FROM t WHERE muid IS NOT NULL AND muid <> 'null' AND muid <> '' AND type IS NOT NULL
