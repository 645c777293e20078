WITH stored AS {{*rows missing=''}},
missing AS (
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM stored) UNPIVOT (nulls FOR column_name IN (COLUMNS(*)))
)
SELECT '{{table}}' AS table_name, '{{layer}}' AS layer,
       count(*) AS row_count,
       (SELECT count(*)::INT FROM missing) AS column_count,
       (SELECT sum(missing.nulls)::BIGINT FROM missing) AS null_cells,
       sum({{amount}}::DECIMAL(28, 2))::DOUBLE AS total_amount
FROM stored
