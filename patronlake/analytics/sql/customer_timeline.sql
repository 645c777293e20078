WITH entries(customer_id, entry_kind, entry_id, entry_date, entry_status, amount) AS (
    SELECT customer_id, 'ORDER', order_id, order_date, order_status, order_amount FROM {{active_orders}}
    UNION ALL SELECT customer_id, 'TICKET', ticket_id, ticket_date, ticket_status, NULL FROM {{ticket_lifecycle}}
)
SELECT customer_id, row_number() OVER history AS entry_no, entry_kind, entry_id, entry_date, entry_status, amount,
       coalesce(sum(amount) OVER history, 0)::DOUBLE AS running_spend,
       (entry_date - lag(entry_date) OVER history)::INT AS days_since_previous
FROM entries SEMI JOIN {{dedup_customers}} USING (customer_id)
WINDOW history AS (PARTITION BY customer_id ORDER BY entry_date, entry_kind, entry_id)
