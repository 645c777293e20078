SELECT DISTINCT ticket_id, customer_id, email, customer_segment, total_spend
FROM {{clean_tickets}} JOIN {{customer_profile}} USING (customer_id)
WHERE ticket_id IS NOT NULL AND ticket_status = 'OPEN' AND customer_segment IN ('VIP', 'HIGH_VALUE')
