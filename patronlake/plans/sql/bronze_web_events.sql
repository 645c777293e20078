SELECT nullif(event_id, {{missing}}) AS event_id,
       nullif(customer_id, {{missing}}) AS customer_id,
       event_date,
       nullif(event_type, {{missing}}) AS event_type,
       nullif(channel, {{missing}}) AS channel
FROM feed_web_events
WHERE load_date <= DATE '{{delivered_by}}'
