WITH spend AS {{order_metrics}},
service AS {{ticket_metrics}},
engagement AS {{engagement_metrics}},
outcomes(table_name, check_name, violations) AS (
    SELECT 'gold_customer_orders', 'unique_id', {{repeated_ids table=spend id=customer_id}}
    UNION ALL SELECT 'gold_customer_orders', 'spend_not_negative', count(*) FROM spend WHERE total_spend < 0
    UNION ALL SELECT 'gold_customer_orders', 'average_consistent', count(*) FROM spend
              WHERE abs(total_spend / nullif(total_orders, 0) - average_order_value) > 0.01
    UNION ALL SELECT 'gold_customer_tickets', 'statuses_sum_to_total', count(*) FROM {{count_mismatches}}
              WHERE check_name = 'statuses_sum_to_total'
    UNION ALL SELECT 'gold_customer_tickets', 'counts_not_negative', count(*) FROM service
              WHERE least(open_tickets_count, resolved_tickets_count, closed_tickets_count) < 0
    UNION ALL SELECT 'gold_customer_engagement', 'unique_id', {{repeated_ids table=engagement id=customer_id}}
    UNION ALL SELECT 'gold_customer_engagement', 'types_sum_to_total', count(*) FROM {{count_mismatches}}
              WHERE check_name = 'types_sum_to_total'
)
SELECT 'gold' AS layer, *, violations = 0 AS passed FROM outcomes
