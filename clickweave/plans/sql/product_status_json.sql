-- Product status and extra-key flag read from the JSON extension text.
WITH j AS (
    SELECT product_id, extend_info, coalesce(CASE WHEN json_valid(extend_info) THEN json_type(extend_info) = 'OBJECT' END, false) AS ok FROM product_info
)
SELECT product_id,
    CASE WHEN ok AND regexp_full_match(json_extract_string(extend_info, '$.product_status'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(extend_info, '$.product_status') AS INTEGER) END AS product_status,
    CASE WHEN ok THEN len(list_filter(json_keys(extend_info), lambda k: k <> 'product_status')) > 0 END AS has_extra_keys
FROM j
