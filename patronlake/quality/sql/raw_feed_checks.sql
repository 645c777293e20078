WITH accounts AS (FROM feed_customers),
outcomes(table_name, check_name, violations) AS (
    SELECT 'feed_customers', 'unique_id', {{repeated_ids table=accounts id=customer_id}}
    UNION ALL SELECT 'feed_customers', 'id_not_null', count(*) - count(customer_id) FROM accounts
    UNION ALL SELECT 'feed_customers', 'email_lowercase', count(*) FROM accounts WHERE email <> lower(email)
    UNION ALL SELECT 'feed_customers', 'phone_not_null', count(*) - count(phone) FROM accounts
    UNION ALL SELECT 'feed_customers', 'status_accepted', count(*) FROM accounts
              WHERE customer_status NOT IN ('ACTIVE', 'INACTIVE')
    UNION ALL SELECT 'feed_orders', 'unique_id', {{repeated_ids table=feed_orders id=order_id}}
    UNION ALL SELECT 'feed_orders', 'amount_not_negative', count(*) FROM feed_orders WHERE order_amount < 0
    UNION ALL SELECT 'feed_orders', 'no_cancelled', count(*) FROM feed_orders WHERE order_status = 'CANCELLED'
    UNION ALL SELECT 'feed_orders', 'customer_exists', {{rows_without_customer table=feed_orders}}
    UNION ALL SELECT 'feed_tickets', 'customer_exists', {{rows_without_customer table=feed_tickets}}
    UNION ALL SELECT 'feed_tickets', 'status_accepted', count(*) FROM feed_tickets
              WHERE ticket_status NOT IN ('OPEN', 'RESOLVED', 'CLOSED')
    UNION ALL SELECT 'feed_web_events', 'customer_exists', {{rows_without_customer table=feed_web_events}}
)
SELECT 'source' AS layer, *, violations = 0 AS passed FROM outcomes
