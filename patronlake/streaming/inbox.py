"""File source for streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from patronlake.feeds import LOAD_DATE, Feed
from patronlake.session import apply_partition_size_defaults


@dataclass(frozen=True)
class Inbox:
    """An input folder with one subfolder per feed, where deliveries arrive as Parquet files.

    `most_bytes_per_batch` splits a backlog into multiple micro-batches, oldest files first.
    """

    spark: SparkSession
    folder: str
    most_bytes_per_batch: int | None = None

    def __post_init__(self) -> None:
        apply_partition_size_defaults(self.spark)

    def stream(self, feed: Feed) -> DataFrame:
        """Read the feed as a stream using its declared schema, including the load date."""
        reader = self.spark.readStream.schema(feed.delivered_schema)
        if self.most_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.most_bytes_per_batch)
        return reader.parquet(f"{self.folder}/{feed.name}")

    def rows(self, feed: Feed) -> DataFrame:
        """Read the feed as a stream without the load date column."""
        return self.stream(feed).drop(LOAD_DATE)

    def deliver(self, feed: Feed, df: DataFrame) -> None:
        """Append rows, including their load date, to the feed's folder."""
        df.write.parquet(f"{self.folder}/{feed.name}", mode="append")
