SELECT event_date, upper(trim(channel)) AS channel,
       count(DISTINCT event_id) AS event_count, count(DISTINCT customer_id) AS customers
FROM feed_web_events
WHERE load_date - event_date BETWEEN 0 AND 7
GROUP BY 1, 2
