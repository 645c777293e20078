"""Tests comparing customer erasure with a full rebuild from feeds with the erased rows filtered out."""

from pathlib import Path

import pyarrow.parquet as pq

from patronlake import tables as T
from patronlake.functions.text import SPACE_SEPARATORS
from patronlake.operators.joins import lookup
from patronlake.period import REPORT_DATE
from patronlake.plans import consumers, refresh
from patronlake.plans.erasure import _exclude_keys, erase_customers
from patronlake.plans.lineage import PlannedTables
from patronlake.plans.trial import build_refreshed_warehouse
from patronlake.sources import warehouse as storage
from patronlake.sources.archive import Archive
from patronlake.sql_text import render_statement
from tests.archives import (
    days_ago,
    customer,
    make_edge_case_tables,
    make_order,
    make_payment,
    write_archive,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_sql


def keys(rows: list[dict], column: str) -> set[str]:
    return {(row.get(column) or "").strip(SPACE_SEPARATORS).upper() for row in rows} - {
        ""
    }


def exclude_rows(rows: list[dict], column: str, excluded_keys: set[str]) -> list[dict]:
    return [row for row in rows if not keys([row], column) & excluded_keys]


def test_erasure_matches_full_rebuild_and_purges_rows_from_all_files(
    spark, odd_dir, tmp_path
):
    feeds = make_edge_case_tables(seed=1)
    requests = [
        row
        for row in feeds["erasure_requests"]
        if (row["request_date"] or REPORT_DATE) <= REPORT_DATE
    ]
    erased_customer_ids = keys(requests, "customer_id")
    _, latest_orders = run_sql(odd_dir, render_statement("dedup_orders", missing="''"))
    owned_order_ids = keys(
        [
            {"id": row[0]}
            for row in latest_orders
            if keys([{"id": row[1]}], "id") & erased_customer_ids
        ],
        "id",
    )
    retained = {
        name: exclude_rows(feeds[name], "customer_id", erased_customer_ids)
        for name in ("customers", "orders", "tickets", "web_events")
    }
    retained["orders"] = exclude_rows(retained["orders"], "order_id", owned_order_ids)
    erased_order_ids = keys(feeds["orders"], "order_id") - keys(
        retained["orders"], "order_id"
    )
    retained_dir = write_archive(
        tmp_path / "rest",
        **retained,
        payments=exclude_rows(feeds["payments"], "order_id", erased_order_ids)
    )
    counts_before = {
        row[0]: row[2] for row in run_sql(odd_dir, render_statement("full_refresh"))[1]
    }
    _, rebuild_stats = run_sql(retained_dir, render_statement("full_refresh"))

    archive = Archive(spark, odd_dir)
    warehouse, _ = build_refreshed_warehouse(archive, REPORT_DATE)
    consumers.expose_to_consumers(warehouse, "erased")
    erasure = erase_customers(warehouse, archive.erasure_requests(), REPORT_DATE)
    assert_same_rows(
        erasure.report,
        [
            (name, counts_before[name], count, *totals, 0)
            for name, _, count, _, *totals in rebuild_stats
        ],
    )
    assert all(count < counts_before[name] for name, _, count, *_ in rebuild_stats)
    assert_matches_sql(
        spark.table("erased.customer_profile"),
        retained_dir,
        render_statement("customer_profile", missing="''"),
    )
    assert erasure.old_folders == erasure.other_tables == []
    files = Path(warehouse.root.removeprefix("file:")).rglob("*.parquet")
    stored_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert (
        stored_rows
        and not keys(stored_rows, "customer_id") & erased_customer_ids
        and not keys(stored_rows, "order_id") & erased_order_ids
    )

    version = warehouse.snapshot().version
    erase_customers(warehouse, archive.erasure_requests(), REPORT_DATE)
    assert warehouse.snapshot().version == version


def test_erasure_uses_current_order_owner_and_retains_folders_from_previous_runs(
    spark, warehouse, tmp_path, monkeypatch
):
    data_dir = write_archive(
        tmp_path / "feeds",
        customers=[customer(), customer("C2")],
        orders=[
            *(
                make_order("taken over", customer_id=owner, order_date=days_ago(days))
                for owner, days in (("C2", 9), ("c1 ", 1))
            ),
            *(
                make_order("handed on", customer_id=owner, order_date=days_ago(days))
                for owner, days in (("C1", 9), ("C2", 1))
            ),
        ],
        payments=[
            make_payment(order_id=order_id)
            for order_id in (" Taken Over", "handed on", "unknown")
        ],
        erasure_requests=[
            {"customer_id": "C1"},
            {"customer_id": "C2", "request_date": days_ago(-1)},
            {"customer_id": " "},
        ],
    )
    archive = Archive(spark, data_dir)
    refresh.write_planned_tables(
        warehouse, PlannedTables(archive, REPORT_DATE), T.CORE_TABLES
    )
    monkeypatch.setattr(storage, "_OWN_FOLDERS", set())
    erasure = erase_customers(warehouse, archive.erasure_requests(), REPORT_DATE)
    assert_same_rows(
        warehouse.read("bronze_orders")["order_id", "customer_id"],
        [("handed on", "C2")],
    )
    assert_same_rows(
        warehouse.read(T.SILVER_PAYMENTS).select("order_id"),
        [("handed on",), ("unknown",)],
    )
    assert len(erasure.old_folders) == 16 and all(
        Path(folder).exists() for folder in erasure.old_folders
    )


def test_exclude_keys_joins_only_candidate_rows(spread_spark, monkeypatch):
    join_input_counts = []

    def lookup_spy(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return lookup(df, *args, **kwargs)

    monkeypatch.setattr("patronlake.plans.erasure.lookup", lookup_spy)
    input_df = spread_spark.range(5000).selectExpr(
        "id", "concat(' c', nullif(id % 500, 0)) AS customer_id"
    )
    erasure_keys_df = spread_spark.range(1, 4).selectExpr("concat('C', id) AS _key")
    assert_same_rows(
        _exclude_keys(input_df, {"customer_id": erasure_keys_df}),
        input_df.filter("id % 500 NOT IN (1, 2, 3)"),
    )
    assert join_input_counts == [30]
