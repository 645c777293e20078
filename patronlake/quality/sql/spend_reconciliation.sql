WITH fated AS (
    SELECT order_amount,
           CASE WHEN order_amount IS NULL OR order_amount < 0 THEN 'INVALID_AMOUNT'
                WHEN row_number() OVER (
                    PARTITION BY order_id, order_amount >= 0
                    ORDER BY order_date DESC, raw.customer_id, order_amount, order_status
                ) > 1 THEN 'SUPERSEDED'
                WHEN order_status IS NULL THEN 'NO_STATUS'
                WHEN upper(trim(order_status)) = 'CANCELLED' THEN 'CANCELLED'
                WHEN known.customer_id IS NULL THEN 'UNKNOWN_CUSTOMER'
                ELSE 'COUNTED' END AS fate
    FROM feed_orders AS raw
    LEFT JOIN {{dedup_customers}} AS known ON known.customer_id = raw.customer_id
), fates(fate) AS (
    VALUES ('INVALID_AMOUNT'), ('SUPERSEDED'), ('NO_STATUS'), ('CANCELLED'), ('UNKNOWN_CUSTOMER'), ('COUNTED')
)
SELECT fates.fate, count(fated.fate) AS row_count, coalesce(sum(order_amount), 0)::DOUBLE AS amount
FROM fates LEFT JOIN fated ON fated.fate = fates.fate
GROUP BY fates.fate
