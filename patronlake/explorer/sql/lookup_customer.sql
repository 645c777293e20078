SELECT * FROM {{customer_profile}} WHERE customer_id = 'C00000042'
