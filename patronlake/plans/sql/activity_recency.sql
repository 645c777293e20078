SELECT customer_id, last_order_date, last_ticket_date, last_event_date,
       greatest(last_order_date, last_ticket_date, last_event_date) AS last_activity_date,
       (DATE '{{as_of}}' - last_activity_date)::INT AS days_since_activity,
       CASE WHEN days_since_activity <= 90 THEN 'ACTIVE'
            WHEN days_since_activity <= 365 THEN 'DORMANT'
            WHEN days_since_activity > 365 THEN 'CHURNED'
            ELSE 'NO_ACTIVITY' END AS documented_status,
       CASE WHEN days_since_activity < 30 THEN 'ACTIVE'
            WHEN days_since_activity < 90 THEN 'AT_RISK'
            ELSE 'INACTIVE' END AS coded_status
FROM {{dedup_customers}}
LEFT JOIN {{order_metrics}} USING (customer_id)
LEFT JOIN {{ticket_metrics}} USING (customer_id)
LEFT JOIN {{engagement_metrics}} USING (customer_id)
