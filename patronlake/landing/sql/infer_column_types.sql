WITH cells AS (
    SELECT feed, file_name, line_no, len(fields) AS width,
           generate_subscripts(fields, 1)::INT AS column_position, unnest(fields) AS value
    FROM {{parsed_lines}}
    WHERE line <> ''
)
SELECT feed, file_name, column_position, header.value AS column_name, count(cell.value) AS value_count,
       CASE WHEN bool_and(regexp_full_match(cell.value, '-?(0|[1-9]\d{0,17})')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell.value, '-?(0|[1-9]\d*)(\.\d+)?')) THEN 'double'
            WHEN bool_and(regexp_full_match(cell.value, '\d{4}-\d\d-\d\d') AND cell.value >= '0001')
             AND count(try_cast(cell.value AS DATE)) = value_count THEN 'date'
            ELSE 'string' END AS inferred_type
FROM (FROM cells WHERE line_no = 1) AS header
LEFT JOIN (FROM cells WHERE line_no <> 1) AS cell USING (feed, file_name, width, column_position)
GROUP BY feed, file_name, column_position, header.value
