SELECT * FROM {{order_metrics}}
