SELECT *, CASE WHEN regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN [
              nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[1:-2] END, '')
              FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
          ] END AS fields
FROM landing_lines
