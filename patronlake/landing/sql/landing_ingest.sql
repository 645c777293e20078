WITH parsed AS {{parsed_lines}},
classified AS (
    SELECT feed, file_name, line_no, fields, fields[date_place] AS date_text, fields[amount_place] AS amount_text,
           CASE WHEN declared IS NULL OR header IS DISTINCT FROM declared THEN 'BAD_HEADER'
                WHEN line = '' THEN 'BLANK'
                WHEN len(fields) IS DISTINCT FROM len(declared) THEN 'MALFORMED'
                WHEN date_text IS DISTINCT FROM strftime(try_strptime(date_text, '%Y-%m-%d'), '%Y-%m-%d')
                  OR NOT regexp_full_match(date_text, '\d{4}-\d\d-\d\d') OR date_text < '0001' THEN 'BAD_DATE'
                WHEN NOT regexp_full_match(amount_text, '-?\d{1,16}(\.\d\d?)?') THEN 'BAD_AMOUNT'
                ELSE 'LOADED' END AS outcome
    FROM parsed
    LEFT JOIN (SELECT feed, file_name, fields AS header FROM parsed WHERE line_no = 1) USING (feed, file_name)
    LEFT JOIN {{declared_layouts}} USING (feed)
    WHERE line_no <> 1
)
SELECT feed, file_name, line_no, outcome,
       CASE WHEN outcome = 'LOADED' THEN fields END AS fields,
       CASE WHEN outcome = 'LOADED' THEN date_text END::DATE AS row_date,
       CASE WHEN outcome = 'LOADED' THEN amount_text END::DECIMAL(18, 2) AS amount
FROM classified
