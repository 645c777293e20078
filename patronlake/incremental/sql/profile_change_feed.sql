WITH paired AS (
    SELECT later.customer_id, earlier.customer_segment IS NULL AS is_new,
           to_json(earlier) AS old_row, to_json(later) AS new_row,
           earlier.customer_segment AS old_segment, later.customer_segment AS new_segment,
           earlier.customer_activity_status AS old_activity_status,
           later.customer_activity_status AS new_activity_status,
           (later.total_spend::DECIMAL(28, 2) - coalesce(earlier.total_spend, 0)::DECIMAL(28, 2))::DOUBLE
               AS spend_change
    FROM {{customer_profile}} AS later
    LEFT JOIN {{customer_profile as_of=2026-05-31 delivered_by=2026-05-31}} AS earlier
           ON earlier.customer_id IS NOT DISTINCT FROM later.customer_id
)
SELECT customer_id, CASE WHEN is_new THEN 'INSERT' ELSE 'UPDATE' END AS change_type,
       list_sort([
           name FOR name IN json_keys(new_row)
           IF NOT is_new AND (old_row ->> name) IS DISTINCT FROM (new_row ->> name)
       ]) AS changed_columns,
       old_segment, new_segment, old_activity_status, new_activity_status, spend_change
FROM paired
WHERE old_row IS DISTINCT FROM new_row
