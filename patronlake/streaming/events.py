"""Streaming jobs for web events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from patronlake.feeds import LOAD_DATE, WEB_EVENTS
from patronlake.incremental import merges
from patronlake.operators.dedup import get_new_distinct_rows
from patronlake.operators.frames import union_all
from patronlake.operators.joins import semi_join
from patronlake.plans import silver
from patronlake.rules import ON_TIME_DAYS
from patronlake.session import shuffles_for
from patronlake.sources.warehouse import Transaction
from patronlake.streaming.inbox import Inbox
from patronlake.streaming.runner import Sink

DISTINCT_EVENTS = "silver_web_events_distinct"
DAILY_TRAFFIC = "daily_traffic"
DAILY_TRAFFIC_IDS = "daily_traffic_ids"
OFF_TIME_EVENTS = "off_time_events"


def ingest_events(inbox: Inbox, sink: Sink) -> StreamingQuery:
    """Append cleaned events, dropping duplicate rows regardless of how late they arrive."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        _append_new_rows(txn, DISTINCT_EVENTS, batch_df)

    return sink.start(
        "event_ingest", silver.clean_events(inbox.rows(WEB_EVENTS)), process_batch
    )


def maintain_engagement(inbox: Inbox, sink: Sink) -> StreamingQuery:
    """Incrementally merge each batch's new events into the silver events and gold engagement tables."""
    return sink.start("engagement", inbox.rows(WEB_EVENTS), merges.merge_events)


def count_daily_traffic(inbox: Inbox, sink: Sink) -> StreamingQuery:
    """Count distinct events and customers per day and channel, for rows that arrive at most a week late.

    Other rows go to a side table. Lateness is based on each row's load date, and IDs are deduplicated against
    those stored for the same day. Unlike with a watermark, the result is therefore independent of file
    arrival order and batch boundaries.
    """
    is_on_time = coalesce(
        datediff(LOAD_DATE, "event_date").between(0, ON_TIME_DAYS), lit(False)
    )
    keys = ["event_date", "channel"]
    metrics = {"event_count": "event_id", "customers": "customer_id"}

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        ids_df = batch_df.filter(is_on_time).unpivot(
            keys, list(metrics.values()), "id_column", "id"
        )
        id_exprs = {
            name: when(col("id_column") == column, col("id"))
            for name, column in metrics.items()
        }
        new_ids_df = _append_new_rows(txn, DAILY_TRAFFIC_IDS, ids_df)
        delta_df = new_ids_df.groupBy(*keys).agg(
            *(count(id_exprs[name]).alias(name) for name in metrics)
        )
        prior_df = semi_join(txn.read_or_empty(DAILY_TRAFFIC, delta_df), delta_df, keys)
        totals_df = (
            union_all([prior_df, delta_df])
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in metrics))
        )
        txn.upsert(DAILY_TRAFFIC, totals_df, keys)
        txn.append(OFF_TIME_EVENTS, batch_df.filter(~is_on_time))

    events = silver.clean_events(inbox.stream(WEB_EVENTS))
    return sink.start(
        "daily_traffic",
        events,
        process_batch,
        owns=[DAILY_TRAFFIC, DAILY_TRAFFIC_IDS, OFF_TIME_EVENTS],
    )


def _append_new_rows(txn: Transaction, table: str, df: DataFrame) -> DataFrame:
    """Append and return the distinct rows that are not already in the table.

    Duplicates share an event_date and files are sorted by date, so the table scan can skip dates that are
    not in the batch. Only one row per calendar day is collected to the driver.
    """
    counts_by_date = dict(
        df.groupBy(col("event_date").cast("string")).count().collect()
    )
    date_filter = col("event_date").isin([day for day in counts_by_date if day])
    if None in counts_by_date:
        date_filter |= isnull("event_date")
    existing_df = txn.read_or_empty(table, df).filter(date_filter)
    row_count = sum(counts_by_date.values()) + (
        existing_df.count() if table in txn else 0
    )
    with shuffles_for(df.sparkSession, row_count):
        return txn.append(
            table,
            get_new_distinct_rows(df, existing_df).sortWithinPartitions("event_date"),
        )
