SELECT count(*) FROM (SELECT 1 FROM {{table}} GROUP BY {{id}} HAVING count(*) > 1)
