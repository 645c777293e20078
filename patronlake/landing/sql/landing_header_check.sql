WITH files AS (
    SELECT feed, file_name, coalesce(any_value(declared), []) AS required,
           [name FOR name IN coalesce(any_value(fields) FILTER (line_no = 1), []) IF name IS NOT NULL] AS names,
           count(*) FILTER (line_no <> 1) AS data_lines
    FROM {{parsed_lines}} LEFT JOIN {{declared_layouts}} USING (feed)
    GROUP BY feed, file_name
)
SELECT feed, file_name,
       list_sort([name FOR name IN required IF NOT list_contains(names, name)]) AS missing_columns,
       list_sort(list_distinct([name FOR name IN names IF NOT list_contains(required, name)])) AS extra_columns,
       len(missing_columns) = 0 AS passed, names = required AS exact_layout, data_lines
FROM files
