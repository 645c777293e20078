SELECT * FROM {{customer_profile}} ORDER BY customer_id LIMIT 5
