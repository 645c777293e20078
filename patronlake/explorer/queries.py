"""Predefined consumer queries.

If `warehouse_dir` is set, each query runs read-only against the tables stored there. Otherwise it first builds the
tables it needs from the archive in `data_dir`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronlake import tables as T
from patronlake.explorer import adhoc, catalog, search
from patronlake.explorer.overview import overview
from patronlake.period import REPORT_DATE, previous_month_end
from patronlake.plans.lineage import PlannedTables, plan_tables
from patronlake.plans.queries import customer_profile_coded
from patronlake.plans.trial import build_refreshed_warehouse, materialize_profile
from patronlake.sources.archive import Archive
from patronlake.sources.csv_files import get_latest_export, read_csv
from patronlake.sources.scratch import create_scratch_folder
from patronlake.sources.warehouse import Snapshot, Warehouse


def explore_customers(
    spark: SparkSession,
    data_dir: str,
    term: str = " (WICK|dorn) .*@example ",
    segments: Sequence[str] = ("VIP", "HIGH_VALUE", "REGULAR"),
    statuses: Sequence[str] = ("ACTIVE", "DORMANT"),
    as_of: date = REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Search customers by ID, name or email, filter by segment and status, and rank by spend."""
    return search.explore(
        _load_profile(spark, data_dir, as_of, warehouse_dir),
        search.Search(term, segments, statuses),
    )


def explore_coded_profile(
    spark: SparkSession,
    data_dir: str,
    term: str = "",
    segments: Sequence[str] = (),
    statuses: Sequence[str] = ("AT_RISK",),
    as_of: date = REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Search the 16-column profile table and rank by spend. Defaults to all at-risk customers."""
    request = search.Search(term, segments, statuses, status_column="customer_status")
    if warehouse_dir:
        return search.explore(
            Warehouse(spark, warehouse_dir).read(T.STRICT_PROFILE), request
        )
    return search.explore(customer_profile_coded(spark, data_dir, as_of), request)


def explore_stored_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Summarize a warehouse's tables, filter options and saved searches, by default as of the previous month end."""
    archive = Archive(spark, data_dir)
    month_end = previous_month_end(as_of)
    root = (
        warehouse_dir
        or build_refreshed_warehouse(archive.until(month_end), month_end)[0].root
    )
    return overview(Warehouse(spark, root).snapshot(), archive.saved_searches())


def saved_search_counts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count the customers matching each saved search."""
    saved_searches = Archive(spark, data_dir).saved_searches()
    return search.count_saved_searches(
        _load_profile(spark, data_dir, as_of, warehouse_dir), saved_searches
    )


def facet_values(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the options for the explorer's segment and status filters, with their sort positions."""
    return search.facet_values(_load_profile(spark, data_dir, as_of, warehouse_dir))


def rank_by_spend(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rank all customers by spend, highest first."""
    return search.rank_by_spend(_load_profile(spark, data_dir, as_of, warehouse_dir))


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """List every column in a refreshed warehouse with its layer, data type and description."""
    return catalog.describe_tables(
        _load_warehouse_snapshot(spark, data_dir, as_of, warehouse_dir)
    )


def table_lineage(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """List every table in a refreshed warehouse with its layer, upstream tables and size."""
    return catalog.list_tables(
        _load_warehouse_snapshot(spark, data_dir, as_of, warehouse_dir)
    )


def sql_revenue_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute revenue by state and month, with subtotals, using Spark SQL."""
    tables = _load_tables(spark, data_dir, REPORT_DATE, warehouse_dir)
    return adhoc.compute_revenue_rollup(
        tables.read(T.SILVER_CUSTOMERS_DEDUP), tables.read(T.SILVER_ORDERS_ACTIVE)
    )


def _load_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: date,
    warehouse_dir: str | None,
    for_lookups: bool = False,
) -> DataFrame:
    if warehouse_dir:
        return Warehouse(spark, warehouse_dir).read(T.PROFILE)
    return materialize_profile(spark, data_dir, as_of, for_lookups)


def _load_tables(
    spark: SparkSession, data_dir: str, as_of: date, warehouse_dir: str | None
) -> Snapshot | PlannedTables:
    return (
        Warehouse(spark, warehouse_dir).snapshot()
        if warehouse_dir
        else plan_tables(spark, data_dir, as_of)
    )


def _load_warehouse_snapshot(
    spark: SparkSession, data_dir: str, as_of: date, warehouse_dir: str | None
) -> Snapshot:
    if warehouse_dir:
        return Warehouse(spark, warehouse_dir).snapshot()
    return build_refreshed_warehouse(Archive(spark, data_dir), as_of)[0].snapshot()
