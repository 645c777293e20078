SELECT customer_activity_status, count(customer_segment) AS customers
FROM (VALUES ('ACTIVE'), ('DORMANT'), ('CHURNED'), ('NO_ACTIVITY')) AS statuses(customer_activity_status)
LEFT JOIN {{customer_profile}} USING (customer_activity_status)
GROUP BY customer_activity_status
