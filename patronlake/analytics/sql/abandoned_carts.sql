WITH active AS {{active_orders}},
carts AS (
    SELECT customer_id, event_date AS cart_date, count(DISTINCT event_id) AS cart_events, email
    FROM {{clean_events}} JOIN {{dedup_customers}} USING (customer_id)
    WHERE event_type = 'CART' AND event_date <= DATE '{{as_of}}' - 7
    GROUP BY ALL
)
SELECT *, (
    SELECT min(order_date) FROM active WHERE active.customer_id = carts.customer_id AND order_date > cart_date
) AS next_order_date
FROM carts
WHERE NOT EXISTS (
    FROM active WHERE active.customer_id = carts.customer_id AND order_date - cart_date BETWEEN 0 AND 7
)
