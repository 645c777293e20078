WITH sums AS (
    SELECT order_id, any_value(valid.order_id) AS known_id, coalesce(any_value(active.order_amount), 0) AS due,
           coalesce(sum(payment_amount) FILTER (payment_status = 'SUCCESS'), 0) AS paid,
           coalesce(sum(payment_amount) FILTER (payment_status = 'REFUNDED'), 0) AS refunded,
           count(*) FILTER (payment_status = 'FAILED') AS failed_payments
    FROM {{dedup_orders}} AS valid
    LEFT JOIN {{active_orders}} AS active USING (order_id)
    FULL JOIN (SELECT DISTINCT * FROM {{clean_payments}} WHERE payment_amount >= 0) USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY 1
)
SELECT order_id, due::DOUBLE AS amount_due, paid::DOUBLE AS amount_paid, refunded::DOUBLE AS amount_refunded,
       failed_payments, (due - paid + refunded)::DOUBLE AS balance,
       CASE WHEN known_id IS NULL THEN 'NO_ORDER'
            WHEN balance = 0 THEN 'SETTLED'
            WHEN balance < 0 THEN 'OVERPAID'
            WHEN paid = 0 THEN 'UNPAID'
            ELSE 'UNDERPAID' END AS outcome
FROM sums
