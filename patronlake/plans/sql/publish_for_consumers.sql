FROM {{released_tables release_no=1 as_of=2026-05-31 delivered_by=2026-05-31}}
UNION ALL FROM {{released_tables release_no=2}}
