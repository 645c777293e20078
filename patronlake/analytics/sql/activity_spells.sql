WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM {{activity_days}}
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 90) OVER (PARTITION BY customer_id ORDER BY day) AS spell_no
    FROM gaps
)
SELECT customer_id, spell_no, min(day) AS first_day, max(day) AS last_day, count(*) AS active_days,
       (min(day) - lag(max(day)) OVER (PARTITION BY customer_id ORDER BY spell_no))::INT AS days_away
FROM numbered
GROUP BY customer_id, spell_no
