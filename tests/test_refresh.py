"""Tests for full and resumed refreshes, the quality gate and quarantine, using small synthetic datasets."""

import json
from pathlib import Path

import pytest

from patronlake import tables as T
from patronlake.explorer import catalog
from patronlake.incremental.deliveries import apply_delivery
from patronlake.period import REPORT_DATE
from patronlake.plans import consumers, refresh
from patronlake.plans.lineage import PlannedTables
from patronlake.quality import gate, quarantine, suite
from patronlake.sources.archive import Archive
from patronlake.sources.csv_files import write_feeds_as_csv
from patronlake.sources.warehouse import Transaction
from tests.archives import (
    days_ago,
    customer,
    make_event,
    make_order,
    make_valid_tables,
    make_ticket,
    write_archive,
)
from tests.compare import assert_same_rows


def delivery(spark, folder: Path, **overrides):
    archive = Archive(spark, write_archive(folder, **make_valid_tables() | overrides))
    return archive, write_feeds_as_csv(archive, str(folder / "csv"))


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory):
    return delivery(spark, tmp_path_factory.mktemp("sound"))


@pytest.fixture(scope="module")
def flawed(spark, tmp_path_factory):
    return delivery(
        spark,
        tmp_path_factory.mktemp("flawed"),
        customers=[
            customer(),
            customer("C2", customer_status="BANNED"),
            customer(None),
        ],
        orders=[make_order(amount="250"), make_order("O2", customer_id="C2")],
        tickets=[
            make_ticket(load_date=days_ago(1)),
            make_ticket(ticket_status="CLOSED"),
            make_ticket(ticket_status="CLOSED"),
        ],
        web_events=[
            make_event(),
            make_event("E2", event_type="WISH"),
            make_event(None),
        ],
    )


def test_interrupted_refresh_is_atomic_and_skips_completed_tables_on_resume(
    warehouse, sound, flawed, monkeypatch
):
    archive, source = flawed
    refresh.full_refresh(warehouse, sound[1], days_ago(30))
    tables_before = warehouse.snapshot().tables
    written_tables = []
    failing_tables = {T.GOLD_TICKETS}
    original_write = Transaction._write

    def failing_write(txn, table_name, *args):
        written_tables.append(table_name)
        folder = original_write(txn, table_name, *args)
        if table_name in failing_tables:
            raise InterruptedError
        return folder

    monkeypatch.setattr(Transaction, "_write", failing_write)
    with pytest.raises(InterruptedError):
        refresh.full_refresh(warehouse, source, REPORT_DATE)
    assert warehouse.snapshot().tables == tables_before

    written_tables.clear()
    failing_tables.clear()
    refresh.full_refresh(warehouse, source, REPORT_DATE)
    assert written_tables == [T.GOLD_TICKETS, T.PROFILE]
    snapshot_after = warehouse.snapshot()
    expected = PlannedTables(archive, REPORT_DATE)
    for table_name in T.CORE_TABLES:
        assert snapshot_after.tables[table_name] != tables_before[table_name]
        assert_same_rows(snapshot_after.read(table_name), expected.read(table_name))

    written_tables.clear()
    refresh.prepare_refresh(
        warehouse, source, REPORT_DATE, stop_after=T.BRONZE_TABLES[0]
    )
    assert written_tables == [
        T.BRONZE_TABLES[0]
    ], "a released draft must not be resumed"


def test_changed_source_files_or_as_of_date_start_new_draft(spark, warehouse, tmp_path):
    _, source = delivery(spark, tmp_path / "feeds")

    def prepare_draft(as_of):
        return refresh.prepare_refresh(
            warehouse, source, as_of, stop_after=T.BRONZE_TABLES[0]
        ).area_name

    first_draft_name = prepare_draft(REPORT_DATE)
    assert prepare_draft(REPORT_DATE) == first_draft_name != prepare_draft(days_ago(1))
    (Path(source.folder) / "orders" / "late.csv").write_text("order_id")
    assert prepare_draft(REPORT_DATE) != first_draft_name


def test_incomplete_load_is_not_committed(warehouse, sound, monkeypatch):
    original_write = Transaction._write
    monkeypatch.setattr(
        Transaction,
        "_write",
        lambda txn, name, df: original_write(txn, name, df.limit(0)),
    )
    with pytest.raises(refresh.IncompleteLoadError, match="0 rows for 1"):
        refresh.load_bronze(warehouse, sound[1])
    assert not warehouse.snapshot().tables


def test_quality_gate_publishes_valid_version_and_keeps_it_after_rejection(
    warehouse, sound, flawed
):
    published_release = gate.run_gated_refresh(warehouse, sound[1], REPORT_DATE)
    assert_same_rows(
        gate.summarize_release(warehouse, published_release),
        [(41, 0, 0, True, 1, 1, 100.0)],
    )
    published_snapshot = warehouse.snapshot()

    rejected_release = gate.run_gated_refresh(warehouse, flawed[1], REPORT_DATE)
    assert_same_rows(
        gate.summarize_release(warehouse, rejected_release),
        [(41, 5, 5, False, 3, 1, 100.0)],
    )
    assert warehouse.snapshot().version == published_snapshot.version
    assert (
        warehouse.area(suite.REPORTS_AREA)
        .read(suite.QUALITY_REPORT)
        .filter("NOT passed")
        .count()
        == 5
    )

    columns = catalog.describe_tables(warehouse.snapshot()).collect()
    assert {row.table_name for row in columns} == set(T.CORE_TABLES)
    assert {
        row.column_name: row.description for row in columns if row.layer == "product"
    } == T.PROFILE_DATA_DICTIONARY
    assert (
        "bronze_orders",
        "bronze",
        "order_amount",
        4,
        "decimal(18,2)",
        None,
    ) in columns
    catalog_tables = catalog.list_tables(published_snapshot).collect()
    assert (
        len(catalog_tables) == 16
        and (T.GOLD_ORDERS, "gold", [T.SILVER_ORDERS_ACTIVE], 1, 6) in catalog_tables
    )


def test_malformed_source_file_fails_only_row_count_check_of_its_feed(
    spark, warehouse, tmp_path
):
    _, source = delivery(spark, tmp_path / "feeds")
    refresh.full_refresh(warehouse, source, REPORT_DATE)
    (Path(source.folder) / "orders" / "reordered.csv").write_text(
        'customer_id,order_id\nC1,"O\n9"\n'
    )
    report = suite.write_quality_report(warehouse, source).collect()
    assert len(report) == 41
    assert [row[1:4] for row in report if not row.passed] == [
        ("bronze_orders", "row_count_matches_source", 2)
    ]


def test_external_consumers_see_only_current_tables(
    spark, warehouse, sound, flawed, tmp_path
):
    def assert_consumers_up_to_date():
        assert {view.name for view in spark.catalog.listTables("shop")} == {
            *T.CORE_TABLES,
            T.STRICT_PROFILE,
        }
        for table_name in (
            *T.DATA_PRODUCT_TABLES,
            T.SILVER_ORDERS_ACTIVE,
            T.SILVER_WEB_EVENTS,
        ):
            assert_same_rows(
                spark.table(f"shop.{table_name}"), warehouse.read(table_name)
            )
        for table_name in T.DATA_PRODUCT_TABLES:
            assert_same_rows(
                spark.read.parquet(f"{warehouse.root}/{table_name}"),
                warehouse.read(table_name),
            )

    refresh.full_refresh(warehouse, sound[1], days_ago(30))
    refresh.build_strict_product(warehouse, days_ago(30))
    consumers.expose_to_consumers(warehouse, "shop")
    refresh.full_refresh(warehouse, flawed[1], REPORT_DATE)
    assert_consumers_up_to_date()
    assert spark.table("shop.customer_profile_coded").count() == 3
    columns = spark.sql("DESCRIBE shop.customer_profile").collect()
    assert {row.col_name: row.comment for row in columns} == T.PROFILE_DATA_DICTIONARY

    late_dir = write_archive(
        tmp_path / "late",
        orders=[make_order(order_date=days_ago(0), order_status="CANCELLED")],
    )
    apply_delivery(warehouse, Archive(spark, late_dir), "late", REPORT_DATE)
    assert_consumers_up_to_date()
    assert (
        spark.sql("SELECT sum(total_spend) FROM shop.customer_profile_coded").first()[0]
        == 100.0
    )


def test_quarantine_reconciles_row_counts_and_passes_quality_gate(warehouse, flawed):
    assert quarantine.quarantine_and_release(
        warehouse, flawed[0], REPORT_DATE
    ).published
    columns = (
        "customer_id",
        "total_spend",
        "open_tickets_count",
        "closed_tickets_count",
        "web_events",
    )
    assert_same_rows(
        warehouse.read(T.PROFILE).select(*columns), [("C1", 250.0, 0, 1, 1)]
    )

    reports = warehouse.area(suite.REPORTS_AREA)
    quarantined_rows = reports.read(quarantine.QUARANTINE).collect()
    assert_same_rows(
        [row[:3] for row in quarantined_rows],
        [
            (T.SILVER_CUSTOMERS_DEDUP, "UNKNOWN_LABEL", "C2"),
            (T.SILVER_CUSTOMERS_DEDUP, "NULL_ID", None),
            (T.SILVER_ORDERS, "UNKNOWN_CUSTOMER", "O2"),
            (T.SILVER_TICKETS, "SUPERSEDED", "T1"),
            (T.SILVER_TICKETS, "SUPERSEDED", "T1"),
            (T.SILVER_WEB_EVENTS, "UNKNOWN_LABEL", "E2"),
            (T.SILVER_WEB_EVENTS, "NULL_ID", None),
        ],
    )
    assert (
        next(json.loads(row.record) for row in quarantined_rows if row.row_id == "E2")[
            "event_type"
        ]
        == "WISH"
    )
    expected_counts = zip(
        quarantine.VALIDATED_TABLES, (3, 2, 3, 3), (1, 1, 1, 1), (2, 1, 2, 2)
    )
    assert_same_rows(
        reports.read(quarantine.QUARANTINE_RECONCILIATION), expected_counts
    )
