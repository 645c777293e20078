SELECT 'gold_customer_orders' AS table_name, count(*) AS row_count,
       coalesce(sum(total_orders), 0)::BIGINT AS item_count,
       min(first_order_date) AS first_date, max(last_order_date) AS last_date
FROM {{order_metrics}}
UNION ALL
SELECT 'gold_customer_tickets', count(*), coalesce(sum(ticket_counts), 0)::BIGINT,
       min(first_ticket_date), max(last_ticket_date)
FROM {{ticket_metrics}}
UNION ALL
SELECT 'gold_customer_engagement', count(*), coalesce(sum(web_events), 0)::BIGINT,
       min(first_event_date), max(last_event_date)
FROM {{engagement_metrics}}
