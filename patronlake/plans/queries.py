"""Built-in queries that build core tables from the archive in `data_dir`.

Each query writes its tables to `warehouse_dir` (default: scratch space) and reads its result back from them.
"""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from patronlake import tables as T
from patronlake.operators.frames import union_with_labels
from patronlake.period import REPORT_DATE, previous_month_end
from patronlake.plans import consumers, erasure, profile, refresh, reports, silver
from patronlake.plans.lineage import PROFILE_INPUTS, plan_tables
from patronlake.plans.trial import (
    create_csv_feeds,
    build_refreshed_warehouse,
    build_warehouse_with_tables,
)
from patronlake.sources.archive import Archive
from patronlake.sources.scratch import materialize
from patronlake.sources.warehouse import open_warehouse


def clean_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all customer rows with trimmed id and names, normalized email, state and status, and a phone value."""
    return _materialize_table(spark, data_dir, warehouse_dir, T.SILVER_CUSTOMERS)


def dedup_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate cleaned customers by id, keeping the latest registration."""
    return _materialize_table(spark, data_dir, warehouse_dir, T.SILVER_CUSTOMERS_DEDUP)


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's phone number with non-digit characters removed."""
    return silver.phone_digits(
        plan_tables(spark, data_dir).read(T.SILVER_CUSTOMERS_DEDUP)
    )


def dedup_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate orders, keeping the latest version with a valid amount."""
    return _materialize_table(spark, data_dir, warehouse_dir, T.SILVER_ORDERS)


def active_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the deduplicated orders that count toward spend."""
    return _materialize_table(spark, data_dir, warehouse_dir, T.SILVER_ORDERS_ACTIVE)


def clean_payments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all payment rows with a normalized status."""
    return _materialize_table(spark, data_dir, warehouse_dir, T.SILVER_PAYMENTS)


def clean_tickets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all ticket rows with a normalized category and status."""
    return _materialize_table(spark, data_dir, warehouse_dir, T.SILVER_TICKETS)


def clean_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all web event rows with a normalized type and channel."""
    return _materialize_table(spark, data_dir, warehouse_dir, T.SILVER_WEB_EVENTS)


def order_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return order count, total spend, average order value and first and last order dates per customer."""
    return _materialize_table(spark, data_dir, warehouse_dir, T.GOLD_ORDERS)


def ticket_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return ticket counts per customer, in total and by status."""
    return _materialize_table(spark, data_dir, warehouse_dir, T.GOLD_TICKETS)


def engagement_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return web event counts per customer, in total, by type and by channel."""
    return _materialize_table(spark, data_dir, warehouse_dir, T.GOLD_ENGAGEMENT)


def customer_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return one profile row per customer with identity, metrics, spend segment and activity status."""
    return _materialize_table(spark, data_dir, warehouse_dir, T.PROFILE, as_of)


def customer_profile_coded(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the 16-column strict profile, with the 30/90-day activity status in place of the account status."""
    strict_df = profile.strict_profile(
        *map(plan_tables(spark, data_dir).read, PROFILE_INPUTS), as_of
    )
    cluster_by = "customer_id" if warehouse_dir else None
    return open_warehouse(spark, warehouse_dir).replace(
        T.STRICT_PROFILE, strict_df, cluster_by
    )


def activity_recency(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each customer's last activity date, days since activity and status under both activity rules."""
    return profile.compute_activity_recency(
        *map(plan_tables(spark, data_dir).read, PROFILE_INPUTS), as_of
    )


def bronze_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the CSV feeds into bronze tables and report statistics for every stored column."""
    warehouse = open_warehouse(spark, warehouse_dir)
    refresh.load_bronze(warehouse, create_csv_feeds(Archive(spark, data_dir)))
    return reports.bronze_report(warehouse.snapshot())


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer from stored bronze tables and report its row counts."""
    warehouse = build_warehouse_with_tables(spark, data_dir, T.BRONZE_TABLES)
    refresh.build_silver(warehouse)
    return reports.silver_report(warehouse.snapshot())


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold layer from stored silver tables and report its row counts."""
    inputs = [T.SILVER_ORDERS_ACTIVE, T.SILVER_TICKETS, T.SILVER_WEB_EVENTS]
    warehouse = build_warehouse_with_tables(spark, data_dir, inputs)
    refresh.build_gold(warehouse)
    return reports.gold_report(warehouse.snapshot())


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rebuild all sixteen core tables from CSV files and report their row counts and totals."""
    warehouse = open_warehouse(spark, warehouse_dir)
    refresh.full_refresh(warehouse, create_csv_feeds(Archive(spark, data_dir)), as_of)
    return reports.refresh_report(warehouse.snapshot())


def full_refresh_resume(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Interrupt a refresh of last month's warehouse in the gold layer, resume it and return the customer profile."""
    archive = Archive(spark, data_dir)
    last_month_end = previous_month_end(as_of)
    warehouse, _ = build_refreshed_warehouse(
        archive.until(last_month_end), last_month_end
    )
    source = create_csv_feeds(archive)
    refresh.prepare_refresh(warehouse, source, as_of, stop_after=T.GOLD_ORDERS)
    refresh.full_refresh(warehouse, source, as_of)
    return warehouse.read(T.PROFILE)


def publish_for_consumers(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report the totals that consumers read by view name and by path after last month's and this month's releases."""
    archive = Archive(spark, data_dir)
    last_month_end = previous_month_end(as_of)
    database = f"trial_{uuid4().hex}"
    warehouse, _ = build_refreshed_warehouse(
        archive.until(last_month_end), last_month_end
    )
    refresh.build_strict_product(warehouse, last_month_end)
    try:
        consumers.expose_to_consumers(warehouse, database)
        first_report = materialize(
            reports.consumer_report(spark, warehouse.root, database)
        )
        refresh.full_refresh(warehouse, create_csv_feeds(archive), as_of)
        second_report = materialize(
            reports.consumer_report(spark, warehouse.root, database)
        )
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    return union_with_labels("release_no", {1: first_report, 2: second_report})


def erase_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Apply erasure requests to a refreshed warehouse and report each table's row counts before and after."""
    archive = Archive(spark, data_dir)
    warehouse, _ = build_refreshed_warehouse(archive, as_of)
    return erasure.erase_customers(warehouse, archive.erasure_requests(), as_of).report


def _materialize_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    name: str,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    warehouse = open_warehouse(spark, warehouse_dir)
    refresh.write_planned_tables(
        warehouse,
        plan_tables(spark, data_dir, as_of),
        [name],
        for_lookups=bool(warehouse_dir),
    )
    return warehouse.read(name)
