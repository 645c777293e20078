SELECT nullif(payment_id, {{missing}}) AS payment_id,
       nullif(order_id, {{missing}}) AS order_id,
       payment_date,
       payment_amount,
       nullif(payment_status, {{missing}}) AS payment_status
FROM feed_payments
WHERE load_date <= DATE '{{delivered_by}}'
