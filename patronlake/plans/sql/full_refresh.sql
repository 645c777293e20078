FROM {{table_totals layer=bronze table=bronze_customers rows=bronze_customers amount=NULL}}
UNION ALL FROM {{table_totals layer=bronze table=bronze_orders rows=bronze_orders amount=order_amount}}
UNION ALL FROM {{table_totals layer=bronze table=bronze_payments rows=bronze_payments amount=payment_amount}}
UNION ALL FROM {{table_totals layer=bronze table=bronze_tickets rows=bronze_tickets amount=NULL}}
UNION ALL FROM {{table_totals layer=bronze table=bronze_web_events rows=bronze_web_events amount=NULL}}
UNION ALL FROM {{table_totals layer=silver table=silver_customers rows=clean_customers amount=NULL}}
UNION ALL FROM {{table_totals layer=silver table=silver_customers_dedup rows=dedup_customers amount=NULL}}
UNION ALL FROM {{table_totals layer=silver table=silver_orders rows=dedup_orders amount=order_amount}}
UNION ALL FROM {{table_totals layer=silver table=silver_orders_active rows=active_orders amount=order_amount}}
UNION ALL FROM {{table_totals layer=silver table=silver_payments rows=clean_payments amount=payment_amount}}
UNION ALL FROM {{table_totals layer=silver table=silver_tickets rows=clean_tickets amount=NULL}}
UNION ALL FROM {{table_totals layer=silver table=silver_web_events rows=clean_events amount=NULL}}
UNION ALL FROM {{table_totals layer=gold table=gold_customer_orders rows=order_metrics amount=total_spend}}
UNION ALL FROM {{table_totals layer=gold table=gold_customer_tickets rows=ticket_metrics amount=NULL}}
UNION ALL FROM {{table_totals layer=gold table=gold_customer_engagement rows=engagement_metrics amount=NULL}}
UNION ALL FROM {{table_totals layer=product table=customer_profile rows=customer_profile amount=total_spend}}
