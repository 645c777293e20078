SELECT nullif(customer_id, {{missing}}) AS customer_id,
       nullif(first_name, {{missing}}) AS first_name,
       nullif(last_name, {{missing}}) AS last_name,
       nullif(email, {{missing}}) AS email,
       nullif(phone, {{missing}}) AS phone,
       nullif(state, {{missing}}) AS state,
       registration_date,
       nullif(customer_status, {{missing}}) AS customer_status
FROM feed_customers
WHERE load_date <= DATE '{{delivered_by}}'
