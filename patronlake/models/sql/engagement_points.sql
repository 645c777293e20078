SELECT customer_id, customer_segment = 'VIP' AS is_vip,
       [ln(1 + n) FOR n IN [cart_events, login_events, page_view_events, product_view_events, search_events,
                            email_events, mobile_events, web_channel_events]] AS point
FROM {{customer_profile}} JOIN {{engagement_metrics}} USING (customer_id)
