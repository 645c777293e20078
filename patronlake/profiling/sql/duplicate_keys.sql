FROM {{key_versions table=feed_customers id=customer_id}}
UNION ALL FROM {{key_versions table=feed_orders id=order_id}}
UNION ALL FROM {{key_versions table=feed_payments id=payment_id}}
UNION ALL FROM {{key_versions table=feed_tickets id=ticket_id}}
UNION ALL FROM {{key_versions table=feed_web_events id=event_id}}
