SELECT '{{table}}' AS table_name, {{id}} AS key_value, count(*) AS row_count,
       count(DISTINCT delivered) AS versions
FROM (SELECT * EXCLUDE (load_date) FROM {{table}}) AS delivered
GROUP BY key_value
HAVING row_count > 1
