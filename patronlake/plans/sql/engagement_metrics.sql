SELECT customer_id,
       count(DISTINCT event_id) AS web_events,
       min(event_date) AS first_event_date,
       max(event_date) AS last_event_date,
       count(DISTINCT event_id) FILTER (event_type = 'CART') AS cart_events,
       count(DISTINCT event_id) FILTER (event_type = 'LOGIN') AS login_events,
       count(DISTINCT event_id) FILTER (event_type = 'PAGE_VIEW') AS page_view_events,
       count(DISTINCT event_id) FILTER (event_type = 'PRODUCT_VIEW') AS product_view_events,
       count(DISTINCT event_id) FILTER (event_type = 'SEARCH') AS search_events,
       count(DISTINCT event_id) FILTER (channel = 'EMAIL') AS email_events,
       count(DISTINCT event_id) FILTER (channel = 'MOBILE') AS mobile_events,
       count(DISTINCT event_id) FILTER (channel = 'WEB') AS web_channel_events
FROM {{clean_events}}
WHERE customer_id IS NOT NULL
GROUP BY customer_id
