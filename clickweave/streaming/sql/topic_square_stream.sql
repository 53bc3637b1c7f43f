-- Squares of 32-bit integer messages.
SELECT msg_offset, CAST(CAST(value AS BIGINT) * CAST(value AS BIGINT) AS VARCHAR) AS squared
FROM word_feed WHERE regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
