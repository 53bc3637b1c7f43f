-- Actions and exact distinct users, sessions and clicked products per load date.
SELECT date, count(*) AS actions, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
    count(DISTINCT click_product_id) AS clicked_products
FROM user_visit_action WHERE date IS NOT NULL GROUP BY date
