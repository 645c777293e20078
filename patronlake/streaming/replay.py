"""Replay an archive through a streaming job for backfills or testing."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from patronlake.feeds import LOAD_DATE, Feed
from patronlake.operators.frames import union_all
from patronlake.session import run_concurrently, get_shuffle_partitions
from patronlake.sources.archive import Archive
from patronlake.sources.warehouse import Warehouse
from patronlake.streaming.inbox import Inbox
from patronlake.streaming.runner import Sink

StreamJob = Callable[[Inbox, Sink], StreamingQuery]

# Spark cannot coalesce state store partitions like other shuffle partitions, so use fewer for a small archive.
_MIN_ROWS_PER_PARTITION = 100_000


def replay(
    archive: Archive,
    feeds: Sequence[Feed],
    job: StreamJob,
    inbox: Inbox,
    warehouse: Warehouse,
    num_chunks: int = 3,
) -> None:
    """Replay an archive in chunks of consecutive load dates, simulating the original arrival order.

    After each chunk is delivered, the stream restarts from its checkpoint and processes all
    available data.
    """
    spark = archive.spark
    load_dates_df = union_all(
        archive.deliveries(feed).select(LOAD_DATE) for feed in feeds
    )
    min_date, max_date, row_count = load_dates_df.agg(
        F.min(LOAD_DATE), F.max(LOAD_DATE), count("*")
    ).first()
    target_partitions = max(
        row_count // _MIN_ROWS_PER_PARTITION, spark.sparkContext.defaultParallelism
    )
    sink = Sink(
        warehouse,
        state_partitions=min(target_partitions, get_shuffle_partitions(spark)),
    )
    cutoffs = (
        {
            min_date + (max_date - min_date) * i // num_chunks
            for i in range(1, num_chunks)
        }
        if row_count
        else ()
    )
    for chunk in archive.split(sorted(cutoffs)):
        run_concurrently(
            spark,
            (partial(inbox.deliver, feed, chunk.deliveries(feed)) for feed in feeds),
        )
        job(inbox, sink).awaitTermination()
