FROM {{delivery_sizes table=feed_customers day=registration_date amount=NULL}}
UNION ALL FROM {{delivery_sizes table=feed_orders day=order_date amount=order_amount}}
UNION ALL FROM {{delivery_sizes table=feed_payments day=payment_date amount=payment_amount}}
UNION ALL FROM {{delivery_sizes table=feed_tickets day=ticket_date amount=NULL}}
UNION ALL FROM {{delivery_sizes table=feed_web_events day=event_date amount=NULL}}
