"""Predefined queries over the deliveries archived in `data_dir`."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from patronlake.landing import archiving, ingest, layout
from patronlake.period import REPORT_DATE
from patronlake.session import clone_session
from patronlake.sources.archive import Archive
from patronlake.sources.scratch import materialize, create_scratch_folder
from patronlake.sources.warehouse import open_warehouse


def landing_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the delivery into the bronze and quarantine tables and return the outcome of each data line."""
    return ingest.ingest(
        open_warehouse(spark, warehouse_dir), Archive(spark, data_dir).landing_lines()
    )


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file's header for missing, extra and reordered columns."""
    return layout.check_headers(Archive(spark, data_dir).landing_lines())


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file from all of its values."""
    return layout.infer_column_types(Archive(spark, data_dir).landing_lines())


def archive_deliveries(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Archive all deliveries from CSV, loading those on or after `as_of` twice, and return summary statistics."""
    # Cap listing parallelism: there is one folder per feed and date, and by default Spark starts a task for each.
    listing_config = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    # The default open cost of 4 MB per file would limit each task to four days of data.
    session = clone_session(
        spark, listing_config | {"spark.sql.files.openCostInBytes": "512k"}
    )
    earlier, latest = (
        archiving.export_daily_deliveries(
            archive_slice, create_scratch_folder(spark, "deliveries")
        )
        for archive_slice in Archive(session, data_dir).split(
            [as_of - timedelta(days=1)]
        )
    )
    archive = Archive(session, create_scratch_folder(spark, "archive"))
    for source in (earlier, latest, latest):
        archiving.add_deliveries(archive, source)
    return materialize(archiving.summarize_deliveries(archive), spark)
