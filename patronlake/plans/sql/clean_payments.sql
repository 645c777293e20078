SELECT * REPLACE (upper(trim(payment_status)) AS payment_status)
FROM {{bronze_payments}}
