WITH totals AS (
    FROM {{full_refresh}}
    UNION ALL FROM {{table_totals layer=product table=customer_profile_coded rows=customer_profile_coded amount=total_spend}}
)
SELECT {{release_no}} AS release_no, 'NAME' AS read_by, * EXCLUDE (layer) FROM totals
UNION ALL SELECT {{release_no}}, 'PATH', * EXCLUDE (layer) FROM totals WHERE layer = 'product'
