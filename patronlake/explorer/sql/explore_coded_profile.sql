WITH profile AS {{customer_profile_coded}}
SELECT customer_id, first_name, last_name, email, customer_segment, customer_status, total_orders, total_spend,
       row_number() OVER (ORDER BY total_spend DESC, customer_id) AS sort_position,
       count(*) OVER () AS matched_customers, (SELECT count(*) FROM profile) AS total_customers
FROM profile
WHERE customer_status = 'AT_RISK'
