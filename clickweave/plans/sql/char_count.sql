-- Total lines and code points without line feeds.
WITH lines AS (
    SELECT CASE WHEN suffix(text, chr(10)) THEN p[1:len(p) - 1] ELSE p END AS ls
    FROM (SELECT text, string_split(text, chr(10)) AS p FROM documents WHERE text IS NOT NULL)
)
SELECT CAST(coalesce(sum(len(ls)), 0) AS BIGINT) AS lines,
    CAST(coalesce(sum(list_sum(list_transform(ls, lambda x: length(x)))), 0) AS BIGINT) AS chars
FROM lines
