WITH daily AS (
    SELECT *, (first_name, last_name, email, phone, state, customer_status) AS details
    FROM {{clean_customers}}
    WHERE customer_id IS NOT NULL AND registration_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, registration_date
        ORDER BY first_name, last_name, email, phone, state, customer_status
    ) = 1
), versions AS (
    FROM daily
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY registration_date)
)
SELECT customer_id, row_number() OVER timeline AS version_no,
       first_name, last_name, email, phone, state, customer_status,
       registration_date AS valid_from, lead(registration_date) OVER timeline AS valid_to,
       valid_to IS NULL AS is_current
FROM versions
WINDOW timeline AS (PARTITION BY customer_id ORDER BY registration_date)
