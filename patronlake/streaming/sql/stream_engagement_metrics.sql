SELECT * FROM {{engagement_metrics}}
