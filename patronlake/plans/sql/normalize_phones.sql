SELECT customer_id, phone,
       coalesce(nullif(regexp_replace(phone, '[^0-9]', '', 'g'), ''), 'UNKNOWN') AS phone_digits
FROM {{dedup_customers}}
