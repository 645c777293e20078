WITH profile AS {{customer_profile}},
strays AS (
    SELECT upper(trim(customer_id)) AS customer_id, count(order_id) AS lost_orders, sum(order_amount) AS lost
    FROM {{active_orders}} ANTI JOIN profile USING (customer_id)
    GROUP BY 1
)
SELECT customer_id, lost_orders, lost::DOUBLE AS lost_spend, customer_segment,
       ['OCCASIONAL', 'REGULAR', 'FREQUENT', 'HIGH_VALUE', 'VIP'][
           1 + least(floor((total_spend::DECIMAL(28, 2) + lost) / 25000), 4)::INT
       ] AS repaired_segment
FROM strays JOIN profile USING (customer_id)
