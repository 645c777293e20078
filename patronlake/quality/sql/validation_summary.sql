WITH accounts AS {{dedup_customers}},
valid_orders AS {{dedup_orders}},
tickets AS {{clean_tickets}},
outcomes(check_name, violations) AS (
    SELECT 'orphan_orders', {{rows_without_customer table=valid_orders}}
    UNION ALL SELECT 'orphan_tickets', {{rows_without_customer table=tickets}}
    UNION ALL SELECT 'null_customer_ids', count(*) - count(customer_id) FROM accounts
    UNION ALL SELECT 'duplicate_customer_ids', {{repeated_ids table=accounts id=customer_id}}
    UNION ALL SELECT 'negative_orders', count(*) FROM valid_orders WHERE order_amount < 0
)
SELECT *, violations = 0 AS passed FROM outcomes
