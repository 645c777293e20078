WITH labels AS (
    SELECT snapshot_date, customer_id, label_kind, label
    FROM {{monthly_profile_backfill}}
    UNPIVOT (label FOR label_kind IN (customer_segment AS 'SEGMENT', customer_activity_status AS 'ACTIVITY'))
    WHERE customer_id IS NOT NULL
)
SELECT later.snapshot_date, later.label_kind, coalesce(earlier.label, 'NEW') AS from_label,
       later.label AS to_label, count(*) AS customers
FROM labels AS later
LEFT JOIN labels AS earlier
       ON earlier.customer_id = later.customer_id AND earlier.label_kind = later.label_kind
      AND earlier.snapshot_date = date_trunc('month', later.snapshot_date)::DATE - 1
WHERE later.snapshot_date > DATE '2025-07-31'
GROUP BY ALL
