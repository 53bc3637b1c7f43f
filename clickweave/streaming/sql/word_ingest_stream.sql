-- First two space-separated tokens of each line with at least two.
WITH t AS (SELECT msg_offset, list_filter(string_split(value, ' '), lambda x: x <> '') AS tk FROM word_feed WHERE value IS NOT NULL)
SELECT msg_offset, tk[1] AS name, tk[2] AS count_text FROM t WHERE len(tk) >= 2
