WITH visits AS (FROM {{clean_events}} WHERE customer_id IS NOT NULL),
counted AS (
    SELECT customer_id, source_column, pivot_value, count(DISTINCT event_id) AS n
    FROM visits UNPIVOT (pivot_value FOR source_column IN (event_type, channel))
    GROUP BY ALL
), cells AS (
    SELECT customer_id,
           unnest((SELECT list(DISTINCT struct_pack(source_column, pivot_value)) FROM counted), recursive := true)
    FROM (SELECT DISTINCT customer_id FROM visits)
)
SELECT customer_id, source_column, pivot_value, coalesce(n, 0) AS event_count
FROM cells LEFT JOIN counted USING (customer_id, source_column, pivot_value)
