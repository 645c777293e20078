SELECT profile.* EXCLUDE (customer_activity_status) REPLACE (recency.coded_status AS customer_status)
FROM {{customer_profile}} AS profile
JOIN {{activity_recency}} AS recency ON profile.customer_id IS NOT DISTINCT FROM recency.customer_id
