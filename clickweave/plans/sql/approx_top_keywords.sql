-- Search keywords holding at least 3% of all non-empty searches, with their counts.
WITH kw AS (SELECT search_keyword AS keyword FROM user_visit_action WHERE search_keyword IS NOT NULL AND search_keyword <> ''),
c AS (SELECT keyword, count(*) AS est_count FROM kw GROUP BY keyword)
SELECT keyword, est_count FROM c WHERE est_count >= 0.03 * (SELECT count(*) FROM kw)
