WITH reachable AS (
    FROM {{customer_profile}}
    WHERE customer_id IS NOT NULL AND customer_status = 'ACTIVE' AND email LIKE '_%@_%' AND email NOT LIKE '%@%@%'
), candidates AS (
    SELECT 'REENGAGE' AS campaign, * FROM reachable WHERE customer_activity_status = 'DORMANT'
    UNION ALL SELECT 'REWARD', * FROM reachable WHERE customer_segment = 'VIP'
)
SELECT campaign, email, customer_id, first_name, total_spend,
       count(*) OVER (PARTITION BY campaign, email) AS accounts
FROM candidates
QUALIFY row_number() OVER (PARTITION BY campaign, email ORDER BY total_spend DESC, customer_id) = 1
