WITH outcome AS (
    SELECT count(*) AS checks_run, count(*) FILTER (NOT passed) AS checks_failed,
           sum(violations)::BIGINT AS violations, bool_and(passed) AS published
    FROM {{quality_report}}
),
candidate AS {{customer_profile missing=''}},
live AS (
    FROM candidate WHERE (SELECT published FROM outcome)
    UNION ALL
    FROM {{customer_profile as_of=2026-05-31 delivered_by=2026-05-31}} WHERE NOT (SELECT published FROM outcome)
)
SELECT *, (SELECT count(*) FROM candidate) AS candidate_rows, (SELECT count(*) FROM live) AS live_rows,
       (SELECT coalesce(sum(total_spend::DECIMAL(28, 2)), 0)::DOUBLE FROM live) AS live_spend
FROM outcome
