WITH earlier AS {{active_orders delivered_by=since}},
later AS {{active_orders delivered_by=until}}
SELECT CASE WHEN EXISTS (FROM earlier WHERE earlier.order_id IS NOT DISTINCT FROM changed.order_id)
            THEN 'UPDATE' ELSE 'INSERT' END AS change_type, *
FROM (FROM later EXCEPT FROM earlier) AS changed
UNION ALL
SELECT 'DELETE', * FROM earlier ANTI JOIN later ON earlier.order_id IS NOT DISTINCT FROM later.order_id
