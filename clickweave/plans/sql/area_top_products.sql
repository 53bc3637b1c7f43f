-- Top three known products per area with level and ownership labels.
WITH apc AS (
    SELECT c.area, a.click_product_id AS product_id, count(*) AS click_count,
        coalesce(array_to_string(list_sort(list_distinct(list(CAST(c.city_id AS VARCHAR) || ':' || c.city_name))), ','), '') AS city_infos
    FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
    WHERE a.date BETWEEN '2024-03-01' AND '2024-03-30' AND a.click_product_id IS NOT NULL
    GROUP BY c.area, a.click_product_id
)
SELECT a.area,
    CASE WHEN a.area IN ('China North', 'China East') THEN 'A Level' WHEN a.area IN ('China South', 'China Middle') THEN 'B Level'
         WHEN a.area IN ('West North', 'West South') THEN 'C Level' ELSE 'D Level' END AS area_level,
    a.product_id, a.city_infos, a.click_count, p.product_name,
    CASE WHEN coalesce(CASE WHEN json_valid(p.extend_info) THEN json_type(p.extend_info) = 'OBJECT'
              AND json_extract_string(p.extend_info, '$.product_status') = '0' END, false) THEN 'Self' ELSE 'Third Party' END AS product_status,
    CAST(row_number() OVER (PARTITION BY a.area ORDER BY a.click_count DESC, a.product_id) AS INTEGER) AS rank
FROM apc a JOIN product_info p ON a.product_id = p.product_id
QUALIFY rank <= 3
