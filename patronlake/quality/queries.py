"""Predefined data quality queries over the archive in `data_dir`.

Checks run against persisted tables, so each query first builds the tables it needs in scratch storage.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronlake import tables as T
from patronlake.feeds import ORDERS
from patronlake.period import REPORT_DATE, previous_month_end
from patronlake.plans import refresh
from patronlake.plans.lineage import plan_tables
from patronlake.plans.trial import (
    create_csv_feeds,
    build_product_warehouse,
    build_refreshed_warehouse,
    build_warehouse_with_tables,
)
from patronlake.quality import diagnostics, gate, quarantine, suite
from patronlake.quality.checks import Check
from patronlake.sources.archive import Archive
from patronlake.sources.scratch import materialize
from patronlake.sources.warehouse import open_warehouse


def quality_report(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Run all 41 checks on a fully refreshed warehouse and return the results with per-layer totals."""
    return suite.write_quality_report(
        *build_refreshed_warehouse(Archive(spark, data_dir), as_of)
    )


def bronze_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the bronze tables contain every record and column of the source CSV files."""
    warehouse = open_warehouse(spark)
    source = create_csv_feeds(Archive(spark, data_dir))
    refresh.load_bronze(warehouse, source)
    return suite.check_warehouse(warehouse, suite.bronze_checks(), source)


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the silver tables for unique keys, standardized values, valid amounts and referential integrity."""
    return _build_and_check(spark, data_dir, suite.silver_checks())


def gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the gold tables have one row per customer and totals that match their breakdowns."""
    return _build_and_check(spark, data_dir, suite.gold_checks())


def product_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the data product's required columns, grain, accepted values and internal consistency."""
    return _build_and_check(spark, data_dir, suite.product_checks())


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize five silver smoke checks covering orphan rows, null and duplicate IDs, and negative order amounts."""
    return _build_and_check(spark, data_dir, suite.quick_checks()).select(
        "check_name", "violations", "passed"
    )


def raw_feed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver layer's checks on the raw feeds, before any cleaning."""
    return suite.check_source(Archive(spark, data_dir))


def gated_publish(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Attempt a quality-gated refresh of last month's data product and summarize what consumers see afterwards."""
    archive = Archive(spark, data_dir)
    last_month_end = previous_month_end(as_of)
    warehouse = build_product_warehouse(archive.until(last_month_end), last_month_end)
    return gate.summarize_release(
        warehouse, gate.run_gated_refresh(warehouse, create_csv_feeds(archive), as_of)
    )


def quarantine_and_publish(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Quarantine invalid rows and return the published data product, or an empty DataFrame if a check still fails."""
    warehouse = open_warehouse(spark)
    release = quarantine.quarantine_and_release(
        warehouse, Archive(spark, data_dir), as_of
    )
    return warehouse.snapshot().read_or_empty(
        T.PROFILE, like=release.candidate.read(T.PROFILE)
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned orders, tickets, events and payments that have no parent record, with the reason."""
    tables = plan_tables(spark, data_dir)
    return diagnostics.find_orphan_rows(
        tables.read(T.SILVER_CUSTOMERS_DEDUP),
        tables.keep(T.SILVER_ORDERS),
        tables.read(T.SILVER_PAYMENTS),
        tables.read(T.SILVER_TICKETS),
        tables.read(T.SILVER_WEB_EVENTS),
    )


def count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose ticket or event totals do not match their breakdowns."""
    tables = plan_tables(spark, data_dir)
    return diagnostics.count_mismatches(
        tables.read(T.GOLD_TICKETS), tables.read(T.GOLD_ENGAGEMENT)
    )


def spend_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile the raw order feed's row counts and amounts with the spend in the data product."""
    tables = plan_tables(spark, data_dir)
    raw_orders = tables.read(ORDERS.bronze_table)
    customers = tables.read(T.SILVER_CUSTOMERS_DEDUP)
    dispositions = materialize(
        diagnostics.classify_order_dispositions(raw_orders, customers)
    )
    open_warehouse(spark, warehouse_dir).replace(
        "uncounted_orders", dispositions.filter(col("fate") != "COUNTED")
    )
    return diagnostics.summarize_dispositions(dispositions)


def recoverable_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend left unattributed by malformed IDs on orders, and their corrected segment."""
    tables = plan_tables(spark, data_dir)
    order_metrics = tables.keep(T.GOLD_ORDERS)
    return diagnostics.compute_recoverable_spend(tables.customer_value(), order_metrics)


def _build_and_check(
    spark: SparkSession, data_dir: str, checks: Sequence[Check]
) -> DataFrame:
    required_tables = {table for check in checks for table in check.tables}
    return suite.check_warehouse(
        build_warehouse_with_tables(spark, data_dir, required_tables), checks
    )
