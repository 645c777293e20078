WITH history AS {{customer_history}}
SELECT order_id, orders.customer_id, order_date, order_amount, version_no, state, customer_status,
       CASE WHEN NOT EXISTS (FROM history AS known WHERE known.customer_id = orders.customer_id) THEN 'NO_HISTORY'
            WHEN order_date IS NULL THEN 'NO_DATE'
            WHEN version_no IS NULL THEN 'BEFORE_FIRST_VERSION'
            ELSE 'LINKED' END AS outcome
FROM {{active_orders}} AS orders
LEFT JOIN history
       ON history.customer_id = orders.customer_id
      AND valid_from <= order_date AND order_date < coalesce(valid_to, DATE 'infinity')
