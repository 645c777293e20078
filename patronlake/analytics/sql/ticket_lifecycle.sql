WITH versions AS (
    SELECT * REPLACE (upper(trim(category)) AS category, upper(trim(ticket_status)) AS ticket_status)
    FROM feed_tickets
    WHERE ticket_id IS NOT NULL
), current_version AS (
    SELECT *, min(load_date) FILTER (ticket_status IN ('RESOLVED', 'CLOSED'))
                  OVER (PARTITION BY ticket_id) AS resolved_date
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id
        ORDER BY load_date DESC, list_position(['CLOSED', 'RESOLVED', 'OPEN'], ticket_status),
                 customer_id, ticket_date, category, ticket_status
    ) = 1
)
SELECT ticket_id, customer_id, ticket_date, category, ticket_status, resolved_date,
       (resolved_date - ticket_date)::INT AS days_to_resolve,
       EXISTS (
           FROM versions AS later
           WHERE later.ticket_id = current_version.ticket_id
             AND later.ticket_status = 'OPEN' AND later.load_date > resolved_date
       ) AS reopened
FROM current_version
