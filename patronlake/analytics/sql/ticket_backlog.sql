-- Looks up the state of every ticket on every day, instead of adding up movements.
WITH origins AS (
    SELECT ticket_id, upper(trim(category)) AS kind, ticket_date AS raised_on
    FROM feed_tickets
    WHERE ticket_id IS NOT NULL AND ticket_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY load_date, ticket_date, kind) = 1
), states AS (
    SELECT ticket_id, load_date, bool_or(upper(trim(ticket_status)) <> 'OPEN') AS is_settled
    FROM feed_tickets
    WHERE upper(trim(ticket_status)) IN ('OPEN', 'RESOLVED', 'CLOSED')
    GROUP BY ALL
), turns AS (
    SELECT kind, greatest(raised_on, load_date) AS day, is_settled
    FROM states JOIN origins USING (ticket_id)
    QUALIFY is_settled <> lag(is_settled, 1, false) OVER (PARTITION BY ticket_id ORDER BY load_date)
), moments AS (
    SELECT kind, day, count(*) FILTER (is_settled) AS settled, count(*) FILTER (NOT is_settled) AS reopened
    FROM (FROM turns UNION ALL SELECT kind, raised_on, NULL FROM origins)
    GROUP BY ALL
)
SELECT moments.kind AS category, day, count(*) FILTER (raised_on = day) AS raised, settled, reopened,
       count(*) FILTER (is_settled IS NOT TRUE) AS waiting
FROM moments
JOIN origins ON origins.kind IS NOT DISTINCT FROM moments.kind AND raised_on <= day
ASOF LEFT JOIN states ON states.ticket_id = origins.ticket_id AND states.load_date <= day
GROUP BY ALL
