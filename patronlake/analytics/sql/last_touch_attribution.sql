WITH touches AS (
    SELECT customer_id AS visitor_id, event_date AS touch_date, channel, count(DISTINCT event_id) AS visits
    FROM {{clean_events}}
    WHERE channel IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, customer_id, order_date, order_amount, touch_date, channel
FROM {{active_orders}}
LEFT JOIN touches ON visitor_id = customer_id AND order_date - touch_date BETWEEN 0 AND 7
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY touch_date DESC, visits DESC, channel) = 1
