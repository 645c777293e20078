SELECT customer_id, (DATE '2026-04-01' - max(day) FILTER (day <= DATE '2026-04-01'))::INT AS recency_days,
       NOT bool_or(day - DATE '2026-04-01' BETWEEN 1 AND 90) AS churned
FROM {{activity_days}}
GROUP BY customer_id
HAVING recency_days <= 90
