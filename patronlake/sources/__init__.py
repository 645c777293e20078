"""Data sources and sinks: the feed archive, CSV folders, the warehouse and scratch storage."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from patronlake.feeds import Feed


class Source(Protocol):
    """Interface for reading the five feeds, for example from an archive or a folder of CSV files."""

    spark: SparkSession

    def has(self, feed: Feed) -> bool:
        """Return whether the feed exists in this source."""

    def rows(self, feed: Feed) -> DataFrame:
        """Read the feed's records using its declared schema."""

    def count_records(self, feed: Feed) -> int:
        """Return the feed's record count, used to validate a load."""

    def counted_rows(self, feed: Feed) -> tuple[DataFrame, int]:
        """Return the feed's records and record count."""
