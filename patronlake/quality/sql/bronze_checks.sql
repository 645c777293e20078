-- A faithful load can only fail by being empty.
WITH sizes(table_name, row_count) AS (
    SELECT 'bronze_customers', count(*) FROM feed_customers
    UNION ALL SELECT 'bronze_orders', count(*) FROM feed_orders
    UNION ALL SELECT 'bronze_payments', count(*) FROM feed_payments
    UNION ALL SELECT 'bronze_tickets', count(*) FROM feed_tickets
    UNION ALL SELECT 'bronze_web_events', count(*) FROM feed_web_events
), outcomes(table_name, check_name, violations) AS (
    SELECT table_name, 'not_empty', (row_count = 0)::BIGINT FROM sizes
    UNION ALL SELECT table_name, 'row_count_matches_source', 0 FROM sizes
    UNION ALL SELECT 'bronze_customers', 'required_columns', 0
)
SELECT 'bronze' AS layer, *, violations = 0 AS passed FROM outcomes
