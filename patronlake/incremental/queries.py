"""Predefined queries that replay the archive in `data_dir` as a series of deliveries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from patronlake import tables as T
from patronlake.feeds import CUSTOMERS, ORDERS
from patronlake.incremental import deliveries, history, merges, snapshots
from patronlake.period import REPORT_DATE, month_ends, previous_month_end
from patronlake.plans import refresh
from patronlake.plans.lineage import PlannedTables, plan_tables
from patronlake.sources.archive import Archive
from patronlake.sources.warehouse import open_warehouse


def upsert_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Upsert the last three monthly batches, replay the first of them, and return the deduplicated customers."""
    warehouse = open_warehouse(spark)
    initial_load, *monthly_batches = _split_last_three_months(spark, data_dir, as_of)
    for batch in (initial_load, *monthly_batches, monthly_batches[0]):
        deliveries.upsert_customers(warehouse, batch.deliveries(CUSTOMERS))
    return warehouse.read(T.SILVER_CUSTOMERS_DEDUP)


def merge_orders(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Merge the last three monthly batches into the active orders, replay the first, and return the change log."""
    warehouse = open_warehouse(spark)
    initial_load, *monthly_batches = _split_last_three_months(spark, data_dir, as_of)
    refresh.write_planned_tables(
        warehouse,
        PlannedTables(initial_load),
        [T.SILVER_ORDERS, T.SILVER_ORDERS_ACTIVE],
    )
    batches = list(enumerate(monthly_batches, 1))
    for batch_no, batch in (*batches, batches[0]):
        deliveries.merge_orders(warehouse, batch.rows(ORDERS), batch_no)
    return warehouse.read(deliveries.ORDER_CHANGE_LOG)


def incremental_profile_refresh(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Merge the last week's deliveries into a week-old warehouse and return the updated profiles."""
    archive = Archive(spark, data_dir)
    warehouse = open_warehouse(spark)
    last_week = as_of - timedelta(days=7)
    refresh.write_planned_tables(
        warehouse,
        PlannedTables(archive.until(last_week), last_week),
        merges.STATE_TABLES,
    )
    deliveries.apply_delivery(
        warehouse, archive.after(last_week), f"after {last_week}", as_of
    )
    return warehouse.read(T.PROFILE)


def profile_change_feed(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write and return the customers added or changed since the previous month end, with the changed columns."""
    archive = Archive(spark, data_dir)
    last_month = previous_month_end(as_of)
    old_profiles = PlannedTables(archive.until(last_month), last_month).read(T.PROFILE)
    changes = history.diff_profiles(
        old_profiles, PlannedTables(archive, as_of).read(T.PROFILE)
    )
    return open_warehouse(spark, warehouse_dir).replace(
        history.PROFILE_CHANGE_FEED, changes
    )


def customer_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 customer history, with the validity dates of each version."""
    versions = history.customer_history(
        plan_tables(spark, data_dir).read(T.SILVER_CUSTOMERS)
    )
    return open_warehouse(spark, warehouse_dir).replace(
        history.CUSTOMER_HISTORY, versions
    )


def sales_mart_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the sales mart and return each active order with its customer's attributes as of the order date."""
    tables = plan_tables(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    return history.build_sales_mart(
        warehouse, tables.read(T.SILVER_CUSTOMERS), tables.keep(T.SILVER_ORDERS_ACTIVE)
    )


def monthly_profile_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    months: int = 12,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backfill profile snapshots for the last `months` month ends, using only the data delivered by each date."""
    return snapshots.backfill(
        open_warehouse(spark, warehouse_dir),
        Archive(spark, data_dir),
        month_ends(as_of, months),
    )


def segment_migration(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, months: int = 12
) -> DataFrame:
    """Count customer segment and activity status transitions between consecutive month ends."""
    profile_snapshots = monthly_profile_backfill(spark, data_dir, as_of, months)
    return snapshots.count_label_transitions(
        profile_snapshots, month_ends(as_of, months)
    )


def _split_last_three_months(
    spark: SparkSession, data_dir: str, as_of: date
) -> list[Archive]:
    """Split the archive into an initial load and three monthly batches. The last includes any later deliveries."""
    return Archive(spark, data_dir).split(month_ends(previous_month_end(as_of), 3))
