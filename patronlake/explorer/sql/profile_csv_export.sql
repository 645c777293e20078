SELECT * REPLACE (
    nullif(customer_id, '') AS customer_id,
    nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name,
    nullif(email, '') AS email,
    nullif(phone, '') AS phone,
    nullif(customer_status, '') AS customer_status
)
FROM {{customer_profile}}
