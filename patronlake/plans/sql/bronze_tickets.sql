SELECT nullif(ticket_id, {{missing}}) AS ticket_id,
       nullif(customer_id, {{missing}}) AS customer_id,
       ticket_date,
       nullif(category, {{missing}}) AS category,
       nullif(ticket_status, {{missing}}) AS ticket_status
FROM feed_tickets
WHERE load_date <= DATE '{{delivered_by}}'
