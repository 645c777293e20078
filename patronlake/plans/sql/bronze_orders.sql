SELECT nullif(order_id, {{missing}}) AS order_id,
       nullif(customer_id, {{missing}}) AS customer_id,
       order_date,
       order_amount,
       nullif(order_status, {{missing}}) AS order_status
FROM feed_orders
WHERE load_date <= DATE '{{delivered_by}}'
