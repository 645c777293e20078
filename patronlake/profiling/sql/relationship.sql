WITH fan_out AS (
    SELECT count(child.{{key}}) AS children
    FROM (SELECT DISTINCT {{key}} FROM {{parent}} WHERE {{key}} IS NOT NULL) AS parent
    LEFT JOIN {{child}} AS child ON child.{{key}} = parent.{{key}}
    GROUP BY parent.{{key}}
)
SELECT '{{child}}' AS child_table, '{{parent}}' AS parent_table,
       (SELECT count(*) FROM {{child}}) AS child_rows,
       coalesce(sum(children), 0)::BIGINT AS matched_rows,
       (SELECT count(*) FROM {{child}} ANTI JOIN {{parent}} USING ({{key}})) AS unmatched_rows,
       count(*) AS parent_keys,
       count(*) FILTER (children = 0) AS childless_parents,
       coalesce(max(children), 0) AS max_fan_out
FROM fan_out
