-- Occurrences of each distinct line.
WITH lines AS (
    SELECT CASE WHEN suffix(text, chr(10)) THEN p[1:len(p) - 1] ELSE p END AS ls
    FROM (SELECT text, string_split(text, chr(10)) AS p FROM documents WHERE text IS NOT NULL)
)
SELECT line, count(*) AS count FROM (SELECT unnest(ls) AS line FROM lines) GROUP BY line
