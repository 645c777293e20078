"""Parquet archive of every row delivered by the source systems, with its load date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronlake.feeds import LOAD_DATE, Feed
from patronlake.session import apply_partition_size_defaults
from patronlake.sources import files

LANDING_LINES_SCHEMA = "feed string, file_name string, line_no bigint, line string"
ERASURE_REQUESTS_SCHEMA = "request_id bigint, customer_id string, request_date date"
SAVED_SEARCHES_SCHEMA = "search_id bigint, term string, is_literal boolean, segments array<string>, statuses array<string>"


@dataclass(frozen=True)
class Archive:
    """A folder with one `feed_<name>.parquet` table per feed, optionally filtered to a load date range.

    Load date filters are pushed down to the scan, so an archive partitioned by load date gets partition pruning.
    """

    spark: SparkSession
    folder: str
    loaded_after: date | None = None
    loaded_until: date | None = None

    def __post_init__(self) -> None:
        apply_partition_size_defaults(self.spark)

    def after(self, cutoff: date) -> Archive:
        """Return the archive filtered to rows loaded after `cutoff`."""
        return replace(self, loaded_after=max(cutoff, self.loaded_after or cutoff))

    def until(self, cutoff: date) -> Archive:
        """Return the archive filtered to rows loaded on or before `cutoff`."""
        return replace(self, loaded_until=min(cutoff, self.loaded_until or cutoff))

    def split(self, cutoffs: Sequence[date]) -> list[Archive]:
        """Split into consecutive load date ranges ending on the ascending `cutoffs`, plus one for all later dates."""
        if not cutoffs:
            return [self]
        middle_ranges = [
            self.after(start).until(end) for start, end in pairwise(cutoffs)
        ]
        return [self.until(cutoffs[0]), *middle_ranges, self.after(cutoffs[-1])]

    def has(self, feed: Feed) -> bool:
        """Return whether the feed's table exists."""
        return files.exists(self.spark, self.path(feed.source_table))

    def deliveries(self, feed: Feed) -> DataFrame:
        """Read the feed's rows, including the load date column."""
        df = self.spark.read.schema(feed.delivered_schema).parquet(
            self.path(feed.source_table)
        )
        if self.loaded_after:
            df = df.filter(col(LOAD_DATE) > self.loaded_after)
        if self.loaded_until:
            df = df.filter(col(LOAD_DATE) <= self.loaded_until)
        return df

    def rows(self, feed: Feed) -> DataFrame:
        """Read the feed's rows without the load date column."""
        return self.deliveries(feed).drop(LOAD_DATE)

    def count_records(self, feed: Feed) -> int:
        """Return the feed's row count."""
        return self.rows(feed).count()

    def counted_rows(self, feed: Feed) -> tuple[DataFrame, int]:
        """Return the feed's rows and row count."""
        return self.rows(feed), self.count_records(feed)

    def erasure_requests(self) -> DataFrame:
        """Read the customer data erasure requests."""
        return self.spark.read.schema(ERASURE_REQUESTS_SCHEMA).parquet(
            self.path("erasure_requests")
        )

    def landing_lines(self) -> DataFrame:
        """Read the raw lines of CSV files that have landed but have not been loaded yet."""
        return self.spark.read.schema(LANDING_LINES_SCHEMA).parquet(
            self.path("landing_lines")
        )

    def saved_searches(self) -> DataFrame:
        """Read the searches saved by explorer users."""
        return self.spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
            self.path("saved_searches")
        )

    def path(self, table: str) -> str:
        """Return the path of an archive table."""
        return f"{self.folder}/{table}.parquet"
