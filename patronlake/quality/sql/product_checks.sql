WITH profile AS {{customer_profile}},
counted AS (
    SELECT 0::BIGINT AS required_columns,
           {{repeated_ids table=profile id=customer_id}} AS unique_id,
           abs(count(*) - (SELECT count(*) FROM {{dedup_customers}})) AS row_count_matches_customers,
           count(*) - count(customer_id) AS id_not_null,
           count(*) FILTER (least(total_spend, total_orders, average_order_value) < 0) AS metrics_not_negative,
           count(*) - count(*) FILTER (
               customer_segment IN ('VIP', 'HIGH_VALUE', 'FREQUENT', 'REGULAR', 'OCCASIONAL')
           ) AS segment_accepted,
           count(*) - count(*) FILTER (
               customer_activity_status IN ('ACTIVE', 'DORMANT', 'CHURNED', 'NO_ACTIVITY')
           ) AS activity_status_accepted,
           count(*) - count(customer_activity_status) AS activity_status_not_null,
           count(*) FILTER (first_order_date > last_order_date) AS order_dates_ordered,
           count(*) FILTER (total_orders = 0 AND (total_spend, average_order_value) <> (0, 0)) AS no_orders_no_spend
    FROM profile
)
SELECT 'product' AS layer, 'customer_profile' AS table_name, check_name, violations, violations = 0 AS passed
FROM counted UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
