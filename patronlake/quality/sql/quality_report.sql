SELECT *, count(*) OVER (PARTITION BY layer) AS layer_checks,
       count(*) FILTER (NOT passed) OVER (PARTITION BY layer) AS layer_failed
FROM (
    FROM {{bronze_checks}}
    UNION ALL FROM {{silver_checks missing=''}}
    UNION ALL FROM {{gold_checks missing=''}}
    UNION ALL FROM {{product_checks missing=''}}
)
