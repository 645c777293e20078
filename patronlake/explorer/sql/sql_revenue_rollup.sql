SELECT CASE grouping(state, order_month) WHEN 0 THEN 'STATE_MONTH' WHEN 1 THEN 'STATE' ELSE 'TOTAL' END AS grain,
       state, order_month, count(*) AS order_count, count(DISTINCT customer_id) AS customers,
       coalesce(sum(order_amount), 0)::DOUBLE AS revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM {{active_orders}})
JOIN {{dedup_customers}} USING (customer_id)
GROUP BY ROLLUP (state, order_month)
