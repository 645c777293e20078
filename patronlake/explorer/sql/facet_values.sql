SELECT DISTINCT facet, facet_value, dense_rank() OVER (PARTITION BY facet ORDER BY facet_value) AS sort_position
FROM {{customer_profile}}
UNPIVOT (facet_value FOR facet IN (customer_segment, customer_activity_status, customer_status))
