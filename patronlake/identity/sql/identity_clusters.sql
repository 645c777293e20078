WITH RECURSIVE accounts AS (
    SELECT customer_id, email, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM {{dedup_customers}}
    WHERE customer_id IS NOT NULL
), contacts AS (
    SELECT customer_id, email AS contact FROM accounts WHERE email LIKE '_%@_%' AND email NOT LIKE '%@%@%'
    UNION ALL SELECT customer_id, digits FROM accounts WHERE length(digits) >= 7 AND trim(digits, digits[1]) <> ''
), links AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b FROM contacts
), reached(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, b FROM reached JOIN (FROM links UNION SELECT b, a FROM links) ON a = other_id
)
SELECT customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY customer_id
