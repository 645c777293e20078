SELECT *
FROM {{bronze_orders}}
WHERE order_amount >= 0
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY order_date DESC, customer_id, order_amount, order_status
) = 1
