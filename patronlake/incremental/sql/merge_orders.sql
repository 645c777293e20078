SELECT 1 AS batch_no, * FROM {{order_changes since=2026-03-31 until=2026-04-30}}
UNION ALL SELECT 2, * FROM {{order_changes since=2026-04-30 until=2026-05-31}}
UNION ALL SELECT 3, * FROM {{order_changes since=2026-05-31 until=infinity}}
