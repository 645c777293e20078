SELECT CASE WHEN grouping(channel) = 1 THEN 'MONTH' ELSE 'CHANNEL' END AS grain, event_month, channel,
       count(DISTINCT event_date) AS active_days, count(DISTINCT customer_id) AS approx_customers
FROM (SELECT *, date_trunc('month', event_date)::DATE AS event_month FROM {{clean_events}})
WHERE customer_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY event_month, ROLLUP (channel)
