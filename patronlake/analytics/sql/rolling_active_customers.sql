WITH calendar AS (
    SELECT unnest(generate_series(DATE '2024-07-01', DATE '{{as_of}}', INTERVAL 1 DAY))::DATE AS report_date
)
SELECT report_date,
       count(DISTINCT customer_id) FILTER (day = report_date) AS active_that_day,
       count(DISTINCT customer_id) FILTER (report_date - day <= 29) AS active_30,
       count(DISTINCT customer_id) AS active_90
FROM calendar LEFT JOIN {{activity_days}} ON day BETWEEN report_date - 90 AND report_date
GROUP BY report_date
