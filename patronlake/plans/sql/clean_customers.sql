-- DuckDB's trim removes exactly the Unicode space separators.
SELECT * REPLACE (
    trim(customer_id) AS customer_id,
    trim(first_name) AS first_name,
    trim(last_name) AS last_name,
    lower(trim(email)) AS email,
    coalesce(phone, 'UNKNOWN') AS phone,
    upper(trim(state)) AS state,
    upper(trim(customer_status)) AS customer_status
)
FROM {{bronze_customers}}
