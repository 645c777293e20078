"""Archive CSV deliveries as the input for all downstream jobs.

A delivery is one feed's files for one load date, and is stored as one partition of the feed's table. All deliveries
in a call are read, staged and validated by row count before any is committed, so a bad file leaves the tables
unchanged. Reloading a delivery overwrites its partition, and the previous version is kept under `_replaced`.
"""

import re
from collections import Counter
from collections.abc import Mapping
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnull,
    length,
    lit,
    spark_partition_id,
    substring,
    substring_index,
    zeroifnull,
)

from patronlake.feeds import FEEDS, LOAD_DATE, TEXT, Feed
from patronlake.operators.frames import union_with_labels
from patronlake.plans.refresh import IncompleteLoadError
from patronlake.session import run_concurrently
from patronlake.sources import files
from patronlake.sources.archive import Archive
from patronlake.sources.csv_files import CsvFeeds, write_csv
from patronlake.sources.csv_scan import FILE_COLUMN

_LOAD_DATE_PATH_PATTERN = rf"/{LOAD_DATE}=(\d{{4}}-\d\d-\d\d)/[^/]+$"


def add_deliveries(
    archive: Archive, source: CsvFeeds, load_date: date | None = None
) -> None:
    """Add the feeds present in `source` to the archive, partitioned by load date.

    If `load_date` is omitted, each file must be in a partition folder such as `load_date=2026-06-30`.
    """
    feeds = [feed for feed in FEEDS if source.has(feed)]
    if not feeds:
        raise FileNotFoundError(f"{source.folder} holds none of the feeds.")
    attempt = uuid4().hex
    daily_counts = run_concurrently(
        archive.spark,
        (
            partial(_stage_feed, archive, source, feed, load_date, attempt)
            for feed in feeds
        ),
    )
    run_concurrently(
        archive.spark,
        (
            partial(_commit_staged_partitions, archive, *staged, attempt)
            for staged in zip(feeds, daily_counts)
        ),
    )


def export_daily_deliveries(archive: Archive, folder: str) -> CsvFeeds:
    """Export archived deliveries as CSV files, with one folder per feed and load date."""

    def export_feed(feed: Feed) -> None:
        write_csv(
            _cluster_by_load_date(archive.deliveries(feed)),
            f"{folder}/{feed.name}",
            LOAD_DATE,
        )

    run_concurrently(archive.spark, (partial(export_feed, feed) for feed in FEEDS))
    return CsvFeeds(archive.spark, folder)


def summarize_deliveries(archive: Archive) -> DataFrame:
    """Return row, distinct row, null and character counts, the latest date and the total amount per delivery."""

    def summarize_feed(feed: Feed) -> DataFrame:
        occurrences = col("count")
        null_count = sum(isnull(name).cast("long") for name in feed.columns)
        char_count = sum(
            zeroifnull(length(field.name)).cast("long")
            for field in feed.schema
            if field.dataType == TEXT
        )
        amount = col(feed.amount_column) if feed.amount_column else lit(None)
        return (
            archive.deliveries(feed)
            .groupBy(LOAD_DATE, *feed.columns)
            .count()
            .groupBy(LOAD_DATE)
            .agg(
                F.sum(occurrences).alias("row_count"),
                F.count("*").alias("distinct_rows"),
                F.sum(null_count * occurrences).alias("null_cells"),
                F.sum(char_count * occurrences).alias("total_chars"),
                F.max(feed.date_column).alias("last_date"),
                F.sum(amount * occurrences).cast("double").alias("total_amount"),
            )
        )

    summaries = run_concurrently(
        archive.spark, (partial(summarize_feed, feed) for feed in FEEDS)
    )
    return union_with_labels(
        "table_name", {feed.source_table: df for feed, df in zip(FEEDS, summaries)}
    )


def _cluster_by_load_date(df: DataFrame) -> DataFrame:
    """Rebalance by load date if dates are scattered across tasks, since each task writes one file per date."""
    date_task_pairs = df.select(
        LOAD_DATE, spark_partition_id().alias("task")
    ).distinct()
    num_files, num_dates, num_tasks = date_task_pairs.agg(
        F.count("*"), count_distinct(LOAD_DATE), count_distinct("task")
    ).first()
    return (
        df.hint("rebalance", LOAD_DATE)
        if num_files > 2 * (num_dates + num_tasks)
        else df
    )


def _stage_feed(
    archive: Archive, source: CsvFeeds, feed: Feed, load_date: date | None, attempt: str
) -> Mapping[date, int]:
    """Write a feed to staging, partitioned by load date, and return the validated record count for each date."""
    spark, scan = archive.spark, source.scan(feed)
    entry_names = files.list_names(spark, archive.path(feed.source_table))
    if not all(name.startswith((f"{LOAD_DATE}=", "_", ".")) for name in entry_names):
        raise ValueError(
            f"{archive.path(feed.source_table)} is not partitioned by {LOAD_DATE}. Start a new archive."
        )

    expected_counts = Counter({load_date: 0} if load_date else {})
    for file, records in scan.count_records().items():
        if not load_date and not (
            date_match := re.search(_LOAD_DATE_PATH_PATTERN, file)
        ):
            raise ValueError(
                f"{file} does not lie in a folder {LOAD_DATE}=YYYY-MM-DD. Give the load date."
            )
        expected_counts[load_date or date.fromisoformat(date_match[1])] += records

    # Paths were validated above, so extract the date by position. Matching the regex per row is too slow.
    partition_path = substring_index(FILE_COLUMN, "/", -2)
    load_date_col = (
        lit(load_date)
        if load_date
        else substring(partition_path, len(f"{LOAD_DATE}=") + 1, 10).cast("date")
    )
    staging = _get_attempt_archive(archive, "_incoming", attempt)
    dated_rows = scan.rows().select(*feed.columns, load_date_col.alias(LOAD_DATE))
    dated_rows.write.partitionBy(LOAD_DATE).parquet(staging.path(feed.source_table))
    staged_counts = Counter(
        dict(staging.deliveries(feed).groupBy(LOAD_DATE).count().collect())
    )
    if staged_counts != expected_counts:
        raise IncompleteLoadError(
            f"{feed.source_table} got {staged_counts.total()} rows for {expected_counts.total()} records."
        )
    return expected_counts


def _commit_staged_partitions(
    archive: Archive, feed: Feed, records: Mapping[date, int], attempt: str
) -> None:
    spark = archive.spark
    table_path = archive.path(feed.source_table)
    staging_path, backup_path = (
        _get_attempt_archive(archive, name, attempt).path(feed.source_table)
        for name in ("_incoming", "_replaced")
    )
    if not archive.has(feed):
        files.replace_folder(spark, staging_path, table_path, backup_path)
        return
    for load_date, count in records.items():
        partition = f"{LOAD_DATE}={load_date}"
        files.replace_folder(
            spark,
            f"{staging_path}/{partition}" if count else None,
            f"{table_path}/{partition}",
            f"{backup_path}/{partition}",
        )


def _get_attempt_archive(archive: Archive, subfolder: str, attempt: str) -> Archive:
    return Archive(archive.spark, f"{archive.folder}/{subfolder}/{attempt}")
