SELECT customer_id,
       count(DISTINCT order_id) AS total_orders,
       sum(order_amount)::DOUBLE AS total_spend,
       (sum(order_amount) * 100)::HUGEINT::DOUBLE / (count(*) * 100) AS average_order_value,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM {{active_orders}}
WHERE customer_id IS NOT NULL
GROUP BY customer_id
