WITH stored AS {{*table}},
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT column_name, lower(replace(column_type, 'VARCHAR', 'string')) AS data_type
    FROM (DESCRIBE SELECT * FROM {{*table}})
)
SELECT '{{table}}' AS table_name, declared.column_name, data_type,
       count(cells.column_name) AS row_count,
       count(cells.column_name) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       CASE WHEN data_type = 'string' THEN coalesce(sum(length(value)), 0)::BIGINT END AS total_chars
FROM declared
LEFT JOIN cells ON cells.column_name = declared.column_name
GROUP BY declared.column_name, data_type
