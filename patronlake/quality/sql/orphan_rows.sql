WITH children(child_table, child_id, parent_key, row_date, parent) AS (
    SELECT 'silver_orders', order_id, customer_id, order_date, 'customer' FROM {{dedup_orders}}
    UNION ALL SELECT 'silver_tickets', ticket_id, customer_id, ticket_date, 'customer' FROM {{clean_tickets}}
    UNION ALL SELECT 'silver_web_events', event_id, customer_id, event_date, 'customer' FROM {{clean_events}}
    UNION ALL SELECT 'silver_payments', payment_id, order_id, payment_date, 'order' FROM {{clean_payments}}
), parents(kind, id) AS (
    SELECT 'customer', customer_id FROM {{dedup_customers}}
    UNION ALL SELECT 'order', order_id FROM {{dedup_orders}}
)
SELECT child_table, child_id, parent_key, row_date,
       CASE WHEN parent_key IS NULL THEN 'NULL_KEY'
            WHEN padded.id IS NOT NULL THEN 'PADDED_KEY'
            ELSE 'UNKNOWN_KEY' END AS reason
FROM children
ANTI JOIN parents AS same ON same.kind = parent AND same.id = parent_key
LEFT JOIN parents AS padded ON padded.kind = parent AND padded.id = trim(parent_key)
