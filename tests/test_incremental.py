"""Tests that incremental merges produce the same tables as a full rebuild."""

from datetime import date

import pytest

from patronlake import tables as T
from patronlake.feeds import CUSTOMERS, ORDERS
from patronlake.incremental import deliveries, merges, snapshots
from patronlake.operators.narrowing import build_key_filter
from patronlake.period import REPORT_DATE
from patronlake.plans import gold, refresh
from patronlake.plans.lineage import PlannedTables
from patronlake.session import run_concurrently, clone_session
from patronlake.sources.archive import Archive
from patronlake.sources.warehouse import MissingTableError, Warehouse
from patronlake.sql_text import render_statement
from tests.archives import (
    days_ago,
    customer,
    make_event,
    make_feed_df,
    make_order,
    write_archive,
)
from tests.compare import assert_matches_sql, assert_same_rows


def test_customer_upsert_handles_out_of_order_batches(spark, warehouse, odd_dir):
    for batch in reversed(Archive(spark, odd_dir).split([days_ago(200), days_ago(30)])):
        deliveries.upsert_customers(warehouse, batch.deliveries(CUSTOMERS))
    assert_matches_sql(
        warehouse.read(T.SILVER_CUSTOMERS_DEDUP),
        odd_dir,
        render_statement("upsert_customers"),
    )


def test_change_log_records_order_insert_update_and_delete(spark, warehouse):
    initial_order = make_order(order_date=days_ago(9))
    batches = [
        [initial_order],
        [
            initial_order,
            make_order(amount="-1"),
            make_order(order_date=days_ago(9), order_status=" completed"),
        ],
        [make_order(amount="70", order_date=days_ago(8))],
        [make_order(order_date=days_ago(5), order_status="cancelled")],
        [make_order(amount="80", order_date=days_ago(7))],
    ]
    for batch_no, rows in enumerate(batches, 1):
        deliveries.merge_orders(
            warehouse, make_feed_df(spark, ORDERS, rows).coalesce(1), batch_no
        )
    change_log_df = warehouse.read(deliveries.ORDER_CHANGE_LOG)[
        "batch_no", "change_type", "order_amount"
    ]
    assert_same_rows(
        change_log_df, [(1, "INSERT", 100), (3, "UPDATE", 70), (4, "DELETE", 70)]
    )
    assert warehouse.read(T.SILVER_ORDERS_ACTIVE).count() == 0


def test_delivery_updates_all_tables_atomically_and_idempotently(
    spark, warehouse, odd_dir, monkeypatch
):
    archive = Archive(spark, odd_dir)
    earlier, later = archive.split([days_ago(40)])
    refresh.write_planned_tables(
        warehouse, PlannedTables(earlier, days_ago(40)), T.CORE_TABLES
    )
    refresh.build_strict_product(warehouse, days_ago(40))
    initial_version = warehouse.snapshot().version

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(merges, "merge_profiles", raise_interrupted)
        deliveries.apply_delivery(warehouse, later, "june", REPORT_DATE)
    assert warehouse.snapshot().version == initial_version

    assert deliveries.apply_delivery(warehouse, later, "june", REPORT_DATE)
    assert not deliveries.apply_delivery(warehouse, later, "june", REPORT_DATE)
    rebuilt = PlannedTables(archive, REPORT_DATE)
    actual, expected = (
        run_concurrently(spark, [source.read(n).collect for n in T.CORE_TABLES])
        for source in (warehouse, rebuilt)
    )
    for actual_rows, expected_rows in zip(actual, expected, strict=True):
        assert_same_rows(actual_rows, expected_rows)
    assert_matches_sql(
        warehouse.read(T.STRICT_PROFILE),
        odd_dir,
        render_statement("customer_profile_coded"),
    )

    assert deliveries.apply_delivery(warehouse, later, "june, resent", REPORT_DATE)
    assert_same_rows(warehouse.read(T.PROFILE), expected[-1])


def test_upserts_only_customers_with_new_data_or_changed_activity_status(
    spark, warehouse, tmp_path
):
    days_since_visit = {"steady": 20, "ageing": 95, "returning": 200}
    visits = [
        make_event(customer_id=key, event_date=days_ago(days), load_date=days_ago(20))
        for key, days in days_since_visit.items()
    ]
    data_dir = write_archive(
        tmp_path / "feeds",
        customers=[customer(key, load_date=days_ago(20)) for key in days_since_visit],
        web_events=[*visits, make_event(customer_id="returning")],
    )
    earlier, later = Archive(spark, data_dir).split([days_ago(7)])
    deliveries.apply_delivery(warehouse, earlier, "first", days_ago(7))
    deliveries.apply_delivery(warehouse, later, "second", REPORT_DATE)
    (folder,) = warehouse.snapshot().tables[T.PROFILE].upserts
    upserted_df = spark.read.parquet(f"{warehouse.versions_of(T.PROFILE)}/{folder}")
    assert_same_rows(
        upserted_df["customer_id", "customer_activity_status"],
        [("ageing", "DORMANT"), ("returning", "ACTIVE")],
    )


def test_delivery_raises_when_upstream_tables_are_missing(spark, warehouse, empty_dir):
    warehouse.replace(T.PROFILE, spark.range(0))
    with pytest.raises(MissingTableError, match=T.GOLD_ORDERS):
        deliveries.apply_delivery(warehouse, Archive(spark, empty_dir), "any")


def test_backfill_rewrites_only_the_requested_snapshot(spark, warehouse, odd_dir):
    archive = Archive(spark, odd_dir)
    snapshot_dates = [date(2026, 4, 30), date(2026, 5, 31)]
    expected = snapshots.backfill(warehouse, archive, snapshot_dates).collect()
    april_folder, may_folder = (
        warehouse.snapshot().tables[snapshots.PROFILE_HISTORY].folders
    )
    snapshots.backfill(warehouse, archive, snapshot_dates[1:])
    folders = warehouse.snapshot().tables[snapshots.PROFILE_HISTORY].folders
    assert april_folder in folders and may_folder not in folders
    assert_same_rows(warehouse.read(snapshots.PROFILE_HISTORY), expected)


def count_scanned_rows(spark, job) -> int:
    """Run the job and return the total number of input records from Spark's stage metrics."""
    sc = spark.sparkContext
    job_group = f"measured-{id(job)}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def test_small_batch_merge_skips_most_rows_of_clustered_tables(spark, tmp_path):
    session = clone_session(spark, {"parquet.page.row.count.limit": "100"})
    warehouse = Warehouse(session, str(tmp_path))
    orders_df = session.range(200_000).selectExpr(
        "format_string('O%06d', id) AS order_id",
        "format_string('C%05d', id * 7919 % 50000) AS customer_id",
        "DATE '2026-01-01' AS order_date",
        "CAST(100 AS decimal(18, 2)) AS order_amount",
        "'COMPLETED' AS order_status",
    )
    tables = {
        T.SILVER_ORDERS: orders_df,
        T.SILVER_ORDERS_ACTIVE: orders_df,
        T.GOLD_ORDERS: gold.order_metrics(orders_df),
    }
    for name, df in tables.items():
        warehouse.replace(name, df, merges.LOOKUP_COLUMNS[name])
    batch = [
        make_order(f"O2000{i:02d}", customer_id=f"C{i * 2500:05d}") for i in range(20)
    ]
    batch += [
        make_order("O000007", order_status="CANCELLED"),
        make_order("O150000", "70", customer_id="C00000"),
    ]

    def merge_batch():
        with warehouse.change() as transaction:
            merges.merge_order_metrics(
                transaction, make_feed_df(session, ORDERS, batch)
            )

    assert 0 < count_scanned_rows(session, merge_batch) < 0.03 * 450_000
    assert_same_rows(
        warehouse.read(T.GOLD_ORDERS),
        gold.order_metrics(warehouse.read(T.SILVER_ORDERS_ACTIVE)),
    )


@pytest.mark.parametrize("step", [7, 700])
def test_key_filter_keeps_batch_keys_and_prunes_others(spark, step):
    target_df = spark.range(7000).selectExpr("string(nullif(id, 0)) AS key")
    batch_df = target_df.filter(f"zeroifnull(int(key)) % {step} = 0")
    assert_same_rows(build_key_filter(batch_df, "key")(target_df), batch_df)


def test_key_filter_adds_no_exchange_when_batch_is_as_large_as_the_table(spark, capsys):
    target_df = spark.range(3000).selectExpr("id AS key")
    # The batch starts with more duplicates of one key than fit in the key filter's initial sample.
    batch_df = spark.range(-3000, 2000, 1, 1).selectExpr("greatest(id, 0) AS key")
    filtered_df = build_key_filter(batch_df, "key")(target_df)
    filtered_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(filtered_df, batch_df.distinct())
