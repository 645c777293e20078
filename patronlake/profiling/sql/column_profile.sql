WITH delivered AS (SELECT * EXCLUDE (load_date) FROM {{table}}),
declared AS (
    SELECT column_name, row_number() OVER ()::INT AS column_position,
           lower(replace(column_type, 'VARCHAR', 'string')) AS data_type
    FROM (DESCRIBE SELECT * EXCLUDE (load_date) FROM {{table}})
),
missing AS (
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM delivered) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
)
SELECT '{{table}}' AS table_name, column_name, column_position, data_type, null_count,
       (SELECT count(*) FROM delivered) AS row_count,
       count(*) OVER ()::INT AS column_count,
       (SELECT count(*) - count(DISTINCT delivered) FROM delivered) AS duplicate_rows
FROM declared JOIN missing USING (column_name)
