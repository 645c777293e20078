SELECT customer_id, (DATE '{{as_of}}' - last_order_date)::INT AS recency_days, total_orders, total_spend,
       (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INT AS monetary_score
FROM {{customer_profile}}
WHERE last_order_date IS NOT NULL
