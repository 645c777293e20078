WITH merged AS (
    SELECT cluster_id, count(*) AS accounts,
           first(profile ORDER BY registration_date DESC, customer_id) AS survivor,
           sum(total_orders)::BIGINT AS total_orders,
           sum(total_spend::DECIMAL(28, 2))::DOUBLE AS total_spend,
           sum(web_events)::BIGINT AS web_events,
           list(DISTINCT customer_activity_status) AS statuses
    FROM {{identity_clusters}}
    JOIN {{customer_profile}} AS profile USING (customer_id)
    JOIN {{dedup_customers}} USING (customer_id)
    GROUP BY cluster_id
)
SELECT cluster_id, accounts, survivor.customer_id AS surviving_id,
       survivor.first_name, survivor.last_name, survivor.email, total_orders, total_spend, web_events,
       CASE WHEN total_spend >= 100000 THEN 'VIP'
            WHEN total_spend >= 75000 THEN 'HIGH_VALUE'
            WHEN total_spend >= 50000 THEN 'FREQUENT'
            WHEN total_spend >= 25000 THEN 'REGULAR'
            ELSE 'OCCASIONAL' END AS customer_segment,
       [status FOR status IN ['ACTIVE', 'DORMANT', 'CHURNED', 'NO_ACTIVITY'] IF list_contains(statuses, status)][1]
           AS customer_activity_status
FROM merged
