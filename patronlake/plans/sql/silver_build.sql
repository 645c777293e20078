FROM {{distinct_sizes table=silver_customers rows=clean_customers id=customer_id}}
UNION ALL FROM {{distinct_sizes table=silver_customers_dedup rows=dedup_customers id=customer_id}}
UNION ALL FROM {{distinct_sizes table=silver_orders rows=dedup_orders id=order_id}}
UNION ALL FROM {{distinct_sizes table=silver_orders_active rows=active_orders id=order_id}}
UNION ALL FROM {{distinct_sizes table=silver_payments rows=clean_payments id=payment_id}}
UNION ALL FROM {{distinct_sizes table=silver_tickets rows=clean_tickets id=ticket_id}}
UNION ALL FROM {{distinct_sizes table=silver_web_events rows=clean_events id=event_id}}
