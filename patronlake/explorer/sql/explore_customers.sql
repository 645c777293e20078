WITH ranked AS {{rank_by_spend}}
SELECT * REPLACE (row_number() OVER (ORDER BY sort_position) AS sort_position),
       count(*) OVER () AS matched_customers, (SELECT count(*) FROM ranked) AS total_customers
FROM ranked
WHERE regexp_matches(lower(concat_ws(' ', customer_id, first_name, last_name, email)), '(wick|dorn) .*@example')
  AND customer_segment IN ('VIP', 'HIGH_VALUE', 'REGULAR')
  AND customer_activity_status IN ('ACTIVE', 'DORMANT')
