-- The mean is worked out in whole cents, so that a half cent is recognised exactly.
WITH spend AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders, count(*) AS n,
           (sum(order_amount) * 100)::HUGEINT AS cents,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM {{active_orders}}
    GROUP BY customer_id
), joined AS (
    SELECT *, DATE '{{as_of}}' - greatest(last_order_date, last_ticket_date, last_event_date) AS days_since,
           2 * (cents % n) > n OR (2 * (cents % n) = n AND cents // n % 2 = 1) AS goes_up
    FROM {{dedup_customers}}
    LEFT JOIN spend USING (customer_id)
    LEFT JOIN {{ticket_metrics}} USING (customer_id)
    LEFT JOIN {{engagement_metrics}} USING (customer_id)
)
SELECT customer_id, first_name, last_name, email, phone, customer_status,
       coalesce(total_orders, 0) AS total_orders,
       coalesce(cents, 0)::DOUBLE / 100 AS total_spend,
       coalesce(cents // n + goes_up::INT, 0)::DOUBLE / 100 AS average_order_value,
       first_order_date, last_order_date,
       coalesce(open_tickets_count, 0) AS open_tickets_count,
       coalesce(resolved_tickets_count, 0) AS resolved_tickets_count,
       coalesce(closed_tickets_count, 0) AS closed_tickets_count,
       coalesce(web_events, 0) AS web_events,
       CASE WHEN cents >= 100000 * 100 THEN 'VIP'
            WHEN cents >= 75000 * 100 THEN 'HIGH_VALUE'
            WHEN cents >= 50000 * 100 THEN 'FREQUENT'
            WHEN cents >= 25000 * 100 THEN 'REGULAR'
            ELSE 'OCCASIONAL' END AS customer_segment,
       CASE WHEN days_since <= 90 THEN 'ACTIVE'
            WHEN days_since <= 365 THEN 'DORMANT'
            WHEN days_since > 365 THEN 'CHURNED'
            ELSE 'NO_ACTIVITY' END AS customer_activity_status
FROM joined
