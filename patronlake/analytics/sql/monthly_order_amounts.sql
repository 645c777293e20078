SELECT date_trunc('month', order_date)::DATE AS order_month, list(order_amount ORDER BY order_amount) AS amounts
FROM {{active_orders}}
GROUP BY order_month
