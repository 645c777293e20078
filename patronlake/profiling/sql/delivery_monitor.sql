FROM {{daily_deliveries table=feed_customers date=registration_date}}
UNION ALL FROM {{daily_deliveries table=feed_orders date=order_date}}
UNION ALL FROM {{daily_deliveries table=feed_payments date=payment_date}}
UNION ALL FROM {{daily_deliveries table=feed_tickets date=ticket_date}}
UNION ALL FROM {{daily_deliveries table=feed_web_events date=event_date}}
