WITH active AS {{active_orders}}
SELECT ticket_id, customer_id, category, (DATE '{{as_of}}' - ticket_date)::INT AS age_days,
       customer_segment, total_spend,
       (
           SELECT first(order_id ORDER BY order_date DESC, order_id)
           FROM active
           WHERE active.customer_id = ticket.customer_id AND order_id IS NOT NULL
             AND ticket_date - order_date BETWEEN 0 AND 30
       ) AS recent_order_id,
       row_number() OVER (PARTITION BY category ORDER BY total_spend DESC, ticket_date, ticket_id) AS queue_position
FROM {{ticket_lifecycle}} AS ticket
LEFT JOIN {{customer_profile}} USING (customer_id)
WHERE ticket_status = 'OPEN'
