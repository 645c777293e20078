FROM {{profile_snapshot day=2025-07-31}}
UNION ALL FROM {{profile_snapshot day=2025-08-31}}
UNION ALL FROM {{profile_snapshot day=2025-09-30}}
UNION ALL FROM {{profile_snapshot day=2025-10-31}}
UNION ALL FROM {{profile_snapshot day=2025-11-30}}
UNION ALL FROM {{profile_snapshot day=2025-12-31}}
UNION ALL FROM {{profile_snapshot day=2026-01-31}}
UNION ALL FROM {{profile_snapshot day=2026-02-28}}
UNION ALL FROM {{profile_snapshot day=2026-03-31}}
UNION ALL FROM {{profile_snapshot day=2026-04-30}}
UNION ALL FROM {{profile_snapshot day=2026-05-31}}
UNION ALL FROM {{profile_snapshot day=2026-06-30}}
