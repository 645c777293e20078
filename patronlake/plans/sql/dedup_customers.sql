SELECT *
FROM {{clean_customers}}
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY registration_date DESC, first_name, last_name, email, phone, state, customer_status
) = 1
