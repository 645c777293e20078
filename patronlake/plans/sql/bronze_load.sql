FROM {{column_sizes missing='' table=bronze_customers}}
UNION ALL FROM {{column_sizes missing='' table=bronze_orders}}
UNION ALL FROM {{column_sizes missing='' table=bronze_payments}}
UNION ALL FROM {{column_sizes missing='' table=bronze_tickets}}
UNION ALL FROM {{column_sizes missing='' table=bronze_web_events}}
