-- Occurrences of every space-separated word of every line.
SELECT word, count(*) AS count FROM (SELECT unnest(string_split_regex(text, '[ \n]')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
