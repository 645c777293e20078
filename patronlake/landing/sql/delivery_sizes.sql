WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM {{table}}
), cells AS (
    FROM (SELECT row_no, nullif(COLUMNS(* EXCLUDE (row_no, load_date))::VARCHAR, '') FROM numbered)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), measured AS (
    SELECT row_no, list(cell ORDER BY column_name) AS record, count(*) - count(cell) AS missing,
           sum(length(cell)) FILTER (column_name NOT IN ('{{day}}', '{{amount}}')) AS chars
    FROM cells
    GROUP BY row_no
)
SELECT '{{table}}' AS table_name, load_date, count(*) AS row_count, count(DISTINCT record) AS distinct_rows,
       sum(missing)::BIGINT AS null_cells, coalesce(sum(chars), 0)::BIGINT AS total_chars,
       max({{day}}) AS last_date, sum({{amount}}::DECIMAL(28, 2))::DOUBLE AS total_amount
FROM numbered JOIN measured USING (row_no)
GROUP BY load_date
