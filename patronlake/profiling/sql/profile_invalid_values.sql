WITH domains(table_name, column_name, allowed) AS (
    VALUES ('feed_customers', 'customer_status', ['ACTIVE', 'INACTIVE']),
           ('feed_orders', 'order_status', ['COMPLETED', 'DELIVERED', 'PENDING', 'CANCELLED']),
           ('feed_payments', 'payment_status', ['SUCCESS', 'FAILED', 'REFUNDED']),
           ('feed_tickets', 'category', ['ACCOUNT', 'DELIVERY', 'PAYMENT', 'PRODUCT']),
           ('feed_tickets', 'ticket_status', ['OPEN', 'RESOLVED', 'CLOSED']),
           ('feed_web_events', 'event_type', ['CART', 'LOGIN', 'PAGE_VIEW', 'PRODUCT_VIEW', 'SEARCH']),
           ('feed_web_events', 'channel', ['EMAIL', 'MOBILE', 'WEB'])
), labels(column_name, label) AS (
    SELECT 'customer_status', customer_status FROM feed_customers
    UNION ALL SELECT 'order_status', order_status FROM feed_orders
    UNION ALL SELECT 'payment_status', payment_status FROM feed_payments
    UNION ALL SELECT 'category', category FROM feed_tickets
    UNION ALL SELECT 'ticket_status', ticket_status FROM feed_tickets
    UNION ALL SELECT 'event_type', event_type FROM feed_web_events
    UNION ALL SELECT 'channel', channel FROM feed_web_events
), counted AS (
    SELECT table_name, column_name,
           count(*) FILTER (NOT list_contains(allowed, upper(trim(label)))) AS out_of_domain,
           count(*) FILTER (list_contains(allowed, upper(trim(label))) AND NOT list_contains(allowed, label))
               AS not_standard
    FROM domains LEFT JOIN labels USING (column_name)
    GROUP BY table_name, column_name
)
FROM counted UNPIVOT (invalid_rows FOR rule_name IN (out_of_domain, not_standard))
UNION ALL SELECT 'feed_orders', 'order_amount', 'negative', count(*) FROM feed_orders WHERE order_amount < 0
UNION ALL SELECT 'feed_payments', 'payment_amount', 'negative', count(*) FROM feed_payments
          WHERE payment_amount < 0
UNION ALL SELECT 'feed_customers', 'registration_date', 'future', count(*) FROM feed_customers
          WHERE registration_date > DATE '{{as_of}}'
UNION ALL SELECT 'feed_orders', 'order_date', 'future', count(*) FROM feed_orders
          WHERE order_date > DATE '{{as_of}}'
UNION ALL SELECT 'feed_payments', 'payment_date', 'future', count(*) FROM feed_payments
          WHERE payment_date > DATE '{{as_of}}'
UNION ALL SELECT 'feed_tickets', 'ticket_date', 'future', count(*) FROM feed_tickets
          WHERE ticket_date > DATE '{{as_of}}'
UNION ALL SELECT 'feed_web_events', 'event_date', 'future', count(*) FROM feed_web_events
          WHERE event_date > DATE '{{as_of}}'
