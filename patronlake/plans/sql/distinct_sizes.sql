SELECT '{{table}}' AS table_name,
       count(*) AS row_count,
       count(DISTINCT stored) AS distinct_rows,
       count(DISTINCT {{id}}) AS distinct_ids
FROM {{*rows}} AS stored
