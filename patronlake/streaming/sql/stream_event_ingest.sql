SELECT DISTINCT * FROM {{clean_events}}
