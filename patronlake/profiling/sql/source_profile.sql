FROM {{column_profile table=feed_customers}}
UNION ALL FROM {{column_profile table=feed_orders}}
UNION ALL FROM {{column_profile table=feed_payments}}
UNION ALL FROM {{column_profile table=feed_tickets}}
UNION ALL FROM {{column_profile table=feed_web_events}}
