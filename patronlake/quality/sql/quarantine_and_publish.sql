-- The kept rows take the feeds' place under the profile. After that only an empty feed fails a check.
WITH kept_customers AS (
    SELECT *, DATE '{{as_of}}' AS load_date
    FROM {{dedup_customers}}
    WHERE customer_id IS NOT NULL AND coalesce(customer_status IN ('ACTIVE', 'INACTIVE'), true)
), kept_orders AS (
    SELECT *, DATE '{{as_of}}' AS load_date
    FROM {{dedup_orders}} SEMI JOIN kept_customers USING (customer_id)
    WHERE order_id IS NOT NULL
), kept_tickets AS (
    FROM feed_tickets SEMI JOIN kept_customers USING (customer_id)
    WHERE ticket_id IS NOT NULL AND upper(trim(ticket_status)) IN ('OPEN', 'RESOLVED', 'CLOSED')
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id
        ORDER BY load_date DESC, customer_id, ticket_date, upper(trim(category)), upper(trim(ticket_status))
    ) = 1
), kept_events AS (
    FROM feed_web_events SEMI JOIN kept_customers USING (customer_id)
    WHERE event_id IS NOT NULL
      AND upper(trim(event_type)) IN ('CART', 'LOGIN', 'PAGE_VIEW', 'PRODUCT_VIEW', 'SEARCH')
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY load_date DESC, customer_id, event_date, upper(trim(event_type)), upper(trim(channel))
    ) = 1
), loaded AS {{bronze_checks}}
SELECT *
FROM (
    WITH feed_customers AS (FROM kept_customers), feed_orders AS (FROM kept_orders),
         feed_tickets AS (FROM kept_tickets), feed_web_events AS (FROM kept_events)
    FROM {{customer_profile}}
)
WHERE (SELECT bool_and(passed) FROM loaded)
