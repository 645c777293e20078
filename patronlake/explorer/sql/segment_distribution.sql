SELECT customer_segment, count(*) AS customers FROM {{customer_profile}} GROUP BY customer_segment
