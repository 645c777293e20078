SELECT customer_id,
       count(DISTINCT ticket_id) AS ticket_counts,
       min(ticket_date) AS first_ticket_date,
       max(ticket_date) AS last_ticket_date,
       count(DISTINCT ticket_id) FILTER (ticket_status = 'RESOLVED') AS resolved_tickets_count,
       count(DISTINCT ticket_id) FILTER (ticket_status = 'CLOSED') AS closed_tickets_count,
       count(DISTINCT ticket_id) FILTER (ticket_status = 'OPEN') AS open_tickets_count
FROM {{clean_tickets}}
WHERE customer_id IS NOT NULL
GROUP BY customer_id
