WITH marked AS (
    SELECT load_date, load_date - {{date}} > 7 AS is_late,
           load_date > min(load_date) OVER (PARTITION BY record) AS is_resent
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (load_date))) AS record FROM {{table}})
), calendar AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS day FROM {{table}}
)
SELECT '{{table}}' AS table_name, day AS load_date, count(marked.load_date) AS row_count,
       count(*) FILTER (is_late) AS late_rows, count(*) FILTER (is_resent) AS resent_rows,
       avg(count(marked.load_date)) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS usual_rows
FROM calendar LEFT JOIN marked ON marked.load_date = day
GROUP BY day
