SELECT * REPLACE (upper(trim(category)) AS category, upper(trim(ticket_status)) AS ticket_status)
FROM {{bronze_tickets}}
