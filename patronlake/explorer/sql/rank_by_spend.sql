SELECT customer_id, first_name, last_name, email, customer_segment, customer_activity_status,
       total_orders, total_spend, row_number() OVER (ORDER BY total_spend DESC, customer_id) AS sort_position
FROM {{customer_profile}}
