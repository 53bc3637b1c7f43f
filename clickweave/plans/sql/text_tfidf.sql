-- tf * ln((N + 1) / (df + 1)) per document and lower-case whitespace word.
WITH w AS (
    SELECT doc_id, unnest(string_split_regex(lower(text), '[ \t\n\x0B\f\r]')) AS word FROM documents WHERE text IS NOT NULL
),
tf AS (SELECT doc_id, word, count(*) AS tf FROM w WHERE word <> '' GROUP BY 1, 2),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
n AS (SELECT count(*) AS n FROM documents WHERE text IS NOT NULL)
SELECT tf.doc_id, tf.word, tf.tf, df.df, tf.tf * ln((n.n + 1) / (df.df + 1)) AS weight
FROM tf JOIN df USING (word) CROSS JOIN n
