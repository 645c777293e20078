FROM {{warehouse_overview as_of=2026-05-31 delivered_by=2026-05-31 missing=''}}
