-- Clicks and distinct clicking cities per product (plain one-stage grouping).
SELECT click_product_id AS product_id, count(*) AS clicks, coalesce(list_sort(list_distinct(list(city_id))), []::BIGINT[]) AS city_ids
FROM user_visit_action WHERE click_product_id IS NOT NULL GROUP BY click_product_id
