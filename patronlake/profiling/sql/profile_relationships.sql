FROM {{relationship child=feed_orders parent=feed_customers key=customer_id}}
UNION ALL FROM {{relationship child=feed_tickets parent=feed_customers key=customer_id}}
UNION ALL FROM {{relationship child=feed_web_events parent=feed_customers key=customer_id}}
UNION ALL FROM {{relationship child=feed_payments parent=feed_orders key=order_id}}
