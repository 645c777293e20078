SELECT count(*) FROM {{table}} ANTI JOIN accounts USING (customer_id)
