WITH visits AS {{clean_events}},
active AS {{active_orders}},
entries AS (
    SELECT customer_id, date_trunc('month', event_date)::DATE AS view_month, channel, min(event_date) AS view_date
    FROM visits
    WHERE event_type = 'PRODUCT_VIEW' AND customer_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
), carted AS (
    SELECT *, (
        SELECT min(event_date) FROM visits
        WHERE visits.customer_id = entries.customer_id AND event_type = 'CART'
          AND event_date - view_date BETWEEN 0 AND 7
    ) AS cart_date
    FROM entries
)
SELECT view_month, channel, count(*) AS viewers, count(cart_date) AS carters,
       count(*) FILTER (EXISTS (
           FROM active WHERE active.customer_id = carted.customer_id AND order_date - cart_date BETWEEN 0 AND 7
       )) AS buyers
FROM carted
GROUP BY view_month, channel
