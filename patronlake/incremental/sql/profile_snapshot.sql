SELECT DATE '{{day}}' AS snapshot_date, customer_id, total_orders, total_spend, open_tickets_count, web_events,
       customer_segment, customer_activity_status
FROM {{customer_profile as_of=day delivered_by=day}}
