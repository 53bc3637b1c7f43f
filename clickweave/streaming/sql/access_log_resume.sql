-- Fields of access-log lines matching the 15-field layout.
WITH m AS (
    SELECT msg_offset, regexp_extract(value, '^(\S+)\s(\S+)\s(\W+)\s(\S+)\s(\[.+\])\s(".+")\s(".+")\s(\S+)\s(\S+)\s(".+")\s(".+")\s(".+")\s(".+")\s(".+")\s(".+")$', ['g1', 'g2', 'g3', 'g4', 'g5', 'g6', 'g7', 'g8', 'g9', 'g10', 'g11', 'g12', 'g13', 'g14', 'g15']) AS g
    FROM access_log WHERE regexp_matches(value, '^(\S+)\s(\S+)\s(\W+)\s(\S+)\s(\[.+\])\s(".+")\s(".+")\s(\S+)\s(\S+)\s(".+")\s(".+")\s(".+")\s(".+")\s(".+")\s(".+")$')
)
SELECT msg_offset, g.g1 AS domain, g.g2 AS ip, substring(g.g5, 2, 21) AS time, replace(g.g6, '"', '') AS request,
    substring(g.g11, 2, 12) AS borrow_type, substring(g.g11 || g.g2, 15, 29) AS platform
FROM m
