SELECT customer_id,
       count(*) FILTER (payment_status = 'SUCCESS') AS successful_payments,
       count(*) FILTER (payment_status = 'FAILED') AS failed_payments,
       count(*) FILTER (payment_status = 'REFUNDED') AS refunded_payments,
       sum(CASE payment_status WHEN 'SUCCESS' THEN payment_amount WHEN 'REFUNDED' THEN -payment_amount ELSE 0 END)
           ::DOUBLE AS net_paid,
       max(payment_date) FILTER (payment_status = 'SUCCESS') AS last_payment_date
FROM (SELECT DISTINCT * FROM {{clean_payments}} WHERE payment_amount >= 0)
JOIN {{dedup_orders}} USING (order_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
