SELECT *
FROM (SELECT * REPLACE (upper(trim(order_status)) AS order_status) FROM {{dedup_orders}})
WHERE order_status <> 'CANCELLED'
