"""Build scratch warehouses from an archive, so that jobs can run in isolation from the live warehouse."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronlake import tables as T
from patronlake.feeds import PROFILE_FEEDS
from patronlake.operators.frames import total_rows
from patronlake.plans import refresh
from patronlake.plans.lineage import PlannedTables, plan_tables
from patronlake.session import shuffles_for
from patronlake.sources.archive import Archive
from patronlake.sources.csv_files import CsvFeeds, write_feeds_as_csv
from patronlake.sources.scratch import create_scratch_folder
from patronlake.sources.warehouse import Warehouse, open_warehouse


def create_csv_feeds(archive: Archive) -> CsvFeeds:
    """Export the archive's feeds to a scratch folder as gzipped CSV files."""
    return write_feeds_as_csv(
        archive, create_scratch_folder(archive.spark, "delivery"), gzipped=True
    )


def build_refreshed_warehouse(
    archive: Archive, as_of: date
) -> tuple[Warehouse, CsvFeeds]:
    """Run a full refresh into a new warehouse and return it with its CSV source."""
    warehouse = open_warehouse(archive.spark)
    source = create_csv_feeds(archive)
    refresh.full_refresh(warehouse, source, as_of)
    return warehouse, source


def build_warehouse_with_tables(
    spark: SparkSession, data_dir: str, table_names: Collection[str]
) -> Warehouse:
    """Build a warehouse containing only the given core tables."""
    warehouse = open_warehouse(spark)
    refresh.write_planned_tables(
        warehouse, plan_tables(spark, data_dir), table_names, for_lookups=False
    )
    return warehouse


def build_product_warehouse(
    archive: Archive, as_of: date | None = None, for_lookups: bool = False
) -> Warehouse:
    """Build a warehouse containing only the customer profile table, computed in one pass over the archive."""
    warehouse = open_warehouse(archive.spark)
    with shuffles_for(archive.spark, total_rows(map(archive.rows, PROFILE_FEEDS))):
        refresh.write_planned_tables(
            warehouse, PlannedTables(archive, as_of), [T.PROFILE], for_lookups
        )
    return warehouse


def materialize_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    for_lookups: bool = False,
) -> DataFrame:
    """Write the customer profile table from the full archive in `data_dir` and read it back."""
    return build_product_warehouse(Archive(spark, data_dir), as_of, for_lookups).read(
        T.PROFILE
    )
