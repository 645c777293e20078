SELECT kept.*, min(load_date) AS first_load_date
FROM {{dedup_customers}} AS kept
JOIN feed_customers AS raw
  ON kept.customer_id IS NOT DISTINCT FROM trim(raw.customer_id)
 AND kept.first_name IS NOT DISTINCT FROM trim(raw.first_name)
 AND kept.last_name IS NOT DISTINCT FROM trim(raw.last_name)
 AND kept.email IS NOT DISTINCT FROM lower(trim(raw.email))
 AND kept.phone = coalesce(raw.phone, 'UNKNOWN')
 AND kept.state IS NOT DISTINCT FROM upper(trim(raw.state))
 AND kept.registration_date IS NOT DISTINCT FROM raw.registration_date
 AND kept.customer_status IS NOT DISTINCT FROM upper(trim(raw.customer_status))
GROUP BY ALL
