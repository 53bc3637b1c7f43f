-- Product clicks per area with the distinct cities they came from.
WITH apc AS (
    SELECT c.area, a.click_product_id AS product_id, count(*) AS click_count,
        coalesce(array_to_string(list_sort(list_distinct(list(CAST(c.city_id AS VARCHAR) || ':' || c.city_name))), ','), '') AS city_infos
    FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
    WHERE a.date BETWEEN '2024-03-01' AND '2024-03-30' AND a.click_product_id IS NOT NULL
    GROUP BY c.area, a.click_product_id
)
SELECT * FROM apc
