WITH accounts AS {{dedup_customers}},
valid_orders AS {{dedup_orders}},
tickets AS {{clean_tickets}},
visits AS {{clean_events}},
outcomes(table_name, check_name, violations) AS (
    SELECT 'silver_customers_dedup', 'unique_id', {{repeated_ids table=accounts id=customer_id}}
    UNION ALL SELECT 'silver_customers_dedup', 'id_not_null', count(*) FROM accounts WHERE customer_id IS NULL
    UNION ALL SELECT 'silver_customers_dedup', 'row_count_at_most_bronze',
                     greatest(count(*) - (SELECT count(*) FROM feed_customers), 0) FROM accounts
    UNION ALL SELECT 'silver_customers_dedup', 'email_lowercase', count(*) FROM accounts
              WHERE email <> lower(email)
    UNION ALL SELECT 'silver_customers_dedup', 'phone_not_null', count(*) FROM accounts WHERE phone IS NULL
    UNION ALL SELECT 'silver_customers_dedup', 'status_accepted', count(*) FROM accounts
              WHERE customer_status NOT IN ('ACTIVE', 'INACTIVE')
    UNION ALL SELECT 'silver_orders', 'amount_not_negative', count(*) FROM valid_orders WHERE order_amount < 0
    UNION ALL SELECT 'silver_orders', 'unique_id', {{repeated_ids table=valid_orders id=order_id}}
    UNION ALL SELECT 'silver_orders', 'customer_exists', {{rows_without_customer table=valid_orders}}
    UNION ALL SELECT 'silver_orders_active', 'no_cancelled', count(*) FROM {{active_orders}}
              WHERE order_status = 'CANCELLED'
    UNION ALL SELECT 'silver_tickets', 'customer_exists', {{rows_without_customer table=tickets}}
    UNION ALL SELECT 'silver_tickets', 'status_accepted', count(*) FROM tickets
              WHERE ticket_status NOT IN ('OPEN', 'RESOLVED', 'CLOSED')
    UNION ALL SELECT 'silver_web_events', 'customer_exists', {{rows_without_customer table=visits}}
)
SELECT 'silver' AS layer, *, violations = 0 AS passed FROM outcomes
