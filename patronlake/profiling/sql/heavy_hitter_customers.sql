SELECT customer_id, count(*) AS approx_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM feed_web_events
WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY approx_rows * 200 >= total_rows
