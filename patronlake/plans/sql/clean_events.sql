SELECT * REPLACE (upper(trim(event_type)) AS event_type, upper(trim(channel)) AS channel)
FROM {{bronze_web_events}}
