SELECT customer_id,
       coalesce(sum(order_amount) FILTER (DATE '2026-04-01' - order_date BETWEEN 0 AND 89), 0)::DOUBLE
           AS previous_spend,
       coalesce(sum(order_amount) FILTER (order_date - DATE '2026-04-01' BETWEEN 1 AND 90), 0)::DOUBLE
           AS actual_spend
FROM {{active_orders}} SEMI JOIN {{dedup_customers}} USING (customer_id)
GROUP BY customer_id
HAVING min(order_date) <= DATE '2026-04-01'
