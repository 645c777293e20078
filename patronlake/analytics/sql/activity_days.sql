FROM (
    SELECT customer_id, order_date AS day FROM {{active_orders}}
    UNION SELECT customer_id, ticket_date FROM {{clean_tickets}}
    UNION SELECT customer_id, event_date FROM {{clean_events}}
) SEMI JOIN {{dedup_customers}} USING (customer_id)
WHERE day IS NOT NULL
