SELECT customer_id, total_orders, total_spend, web_events,
       open_tickets_count + resolved_tickets_count + closed_tickets_count AS ticket_total, customer_segment
FROM {{customer_profile}}
WHERE customer_id IS NOT NULL
