FROM (
    VALUES ('customers', ['customer_id', 'first_name', 'last_name', 'email', 'phone', 'state',
                          'registration_date', 'customer_status'], 7, NULL),
           ('orders', ['order_id', 'customer_id', 'order_date', 'order_amount', 'order_status'], 3, 4),
           ('payments', ['payment_id', 'order_id', 'payment_date', 'payment_amount', 'payment_status'], 3, 4),
           ('tickets', ['ticket_id', 'customer_id', 'ticket_date', 'category', 'ticket_status'], 3, NULL),
           ('web_events', ['event_id', 'customer_id', 'event_date', 'event_type', 'channel'], 3, NULL)
) AS layouts(feed, declared, date_place, amount_place)
