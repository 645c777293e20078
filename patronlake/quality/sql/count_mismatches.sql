WITH engagement AS (
    SELECT customer_id, web_events,
           cart_events + login_events + page_view_events + product_view_events + search_events AS by_type,
           email_events + mobile_events + web_channel_events AS by_channel
    FROM {{engagement_metrics}}
), compared(check_name, customer_id, left_count, right_count) AS (
    SELECT 'statuses_sum_to_total', customer_id, ticket_counts,
           open_tickets_count + resolved_tickets_count + closed_tickets_count
    FROM {{ticket_metrics}}
    UNION ALL SELECT 'types_sum_to_total', customer_id, web_events, by_type FROM engagement
    UNION ALL SELECT 'types_match_channels', customer_id, by_type, by_channel FROM engagement
)
FROM compared WHERE left_count <> right_count
