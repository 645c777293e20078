WITH paid AS (
    SELECT order_id, min(payment_date) AS paid_date
    FROM {{clean_payments}}
    WHERE payment_status = 'SUCCESS' AND payment_amount > 0
    GROUP BY order_id
)
SELECT order_id, customer_id, order_date + 7 AS due_date, paid_date,
       CASE WHEN paid_date <= due_date THEN 'ON_TIME'
            WHEN paid_date > due_date THEN 'LATE'
            WHEN due_date < DATE '{{as_of}}' THEN 'OVERDUE'
            ELSE 'WAITING' END AS payment_state
FROM {{active_orders}} LEFT JOIN paid USING (order_id)
WHERE order_id IS NOT NULL AND order_date IS NOT NULL
