"""Write streams to the warehouse with exactly-once semantics."""

import json
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from patronlake.operators.frames import union_all
from patronlake.sources import files
from patronlake.sources.warehouse import Transaction, Warehouse

BatchHandler = Callable[[Transaction, DataFrame], object]

# State grows with the data, so keep it on disk. Values set on the session override these defaults.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Sink:
    """Target warehouse and trigger settings for streaming queries.

    With a trigger interval in `every`, such as "1 minute", a stream runs until stopped. Otherwise it
    stops after processing all available data. `state_partitions` overrides the session's shuffle
    partition count for a new stream; Spark fixes that count for the lifetime of the checkpoint.
    """

    warehouse: Warehouse
    every: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        owns: Sequence[str] = (),
    ) -> StreamingQuery:
        """Start or resume the stream `name`, calling `handler` to write each batch of new or updated rows.

        A batch's writes and its ID are committed atomically. Readers never see a partial batch, and a
        committed batch that Spark retries after a failure is skipped. Batch IDs restart with each new
        checkpoint, so the stream fails to start if the checkpoint for its earlier batches is missing.

        A stream that accumulates counts or alerts `owns` its tables: it cannot account for other jobs' writes.
        """
        batch_key = f"stream {name}"
        snapshot = self.warehouse.snapshot()
        if batch_key not in snapshot.marks and (
            conflicts := [table for table in owns if table in snapshot]
        ):
            raise ValueError(
                f"Another job has built {', '.join(conflicts)}; give the stream its own warehouse."
            )
        checkpoint = f"{self.warehouse.root}/_streams/{self.warehouse.area_name}/{name}"
        query_key = f"{batch_key} query"
        query_id = _read_query_id(stream_df.sparkSession, checkpoint)
        if batch_key in snapshot.marks and (
            query_id is None or snapshot.marks.get(query_key, query_id) != query_id
        ):
            raise ValueError(
                f"{checkpoint} is not the checkpoint of the stream that wrote this warehouse. "
                "Restore that one, or replay the inbox into a new warehouse."
            )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.warehouse.change() as txn:
                if batch_id <= txn.marks.get(batch_key, -1):
                    # The retried batch must still be evaluated to update the state stores.
                    batch_df.write.format("noop").mode("append").save()
                    return
                handler(txn, batch_df)
                txn.marks[batch_key] = batch_id
                txn.marks[query_key] = query_id or _read_query_id(txn.spark, checkpoint)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _START_LOCK, _override_stream_config(
            stream_df.sparkSession, self.state_partitions
        ):
            return (
                stream_df.writeStream.outputMode("update")
                .foreachBatch(write_batch)
                .option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    Unlike `dropDuplicates`, this uses partial aggregation to combine duplicates before the shuffle,
    so a heavily duplicated row does not skew a single task. Batches are identified by their start
    timestamp, which Spark logs and reuses on retry.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams with different schemas so that a single batch and commit covers them all."""
    return union_all(
        df.select(struct(*df.columns).alias(name)) for name, df in streams.items()
    )


def demultiplex_batch(batch_df: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a batch produced by `multiplex_streams`."""
    return batch_df.filter(isnotnull(name)).select(f"{name}.*")


def _read_query_id(spark: SparkSession, checkpoint: str) -> str | None:
    """Read the query ID from the checkpoint metadata, or return None if the query has never started."""
    metadata_path = f"{checkpoint}/metadata"
    return (
        json.loads(files.read_text(spark, metadata_path))["id"]
        if files.exists(spark, metadata_path)
        else None
    )


@contextmanager
def _override_stream_config(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session config. A stream copies it at startup, so it can be restored afterwards."""
    original_conf = spark.conf.getAll
    overrides = {
        key: value
        for key, value in STATE_STORE_CONFIG.items()
        if key not in original_conf
    }
    if state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)
