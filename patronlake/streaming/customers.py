"""Streaming jobs for high-value customer alerts and the customer profile."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from patronlake.feeds import PROFILE_FEEDS, TICKETS
from patronlake.incremental import merges
from patronlake.operators.bloom import filter_possible_matches
from patronlake.operators.joins import lookup
from patronlake.plans import silver
from patronlake.sources.scratch import staged
from patronlake.sources.warehouse import Transaction
from patronlake.streaming.inbox import Inbox
from patronlake.streaming.runner import (
    Sink,
    multiplex_streams,
    deduplicate_stream,
    demultiplex_batch,
)

TICKET_ALERTS = "ticket_alerts"

ALERT_SEGMENTS = ("VIP", "HIGH_VALUE")


def alert_on_tickets(
    inbox: Inbox,
    sink: Sink,
    profile: DataFrame,
    segments: Sequence[str] = ALERT_SEGMENTS,
) -> StreamingQuery:
    """Append one alert per ticket for customers in `segments`, the first time the ticket is seen as open.

    A Bloom filter on those customers' IDs drops most other tickets before they reach the state store.
    """
    customers_df = profile.filter(col("customer_segment").isin(*segments))
    detail_cols = ("email", "customer_segment", "total_spend")
    open_tickets_df = (
        silver.clean_tickets(inbox.rows(TICKETS))
        .filter(col("ticket_status") == "OPEN")
        .select("ticket_id", "customer_id")
        .dropna()
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with staged(txn.spark, batch_df) as staged_df:
            alerts_df = lookup(
                staged_df,
                customers_df.select("customer_id", *detail_cols),
                ["customer_id"],
                "inner",
            )
            txn.append(
                TICKET_ALERTS,
                alerts_df.select("ticket_id", "customer_id", *detail_cols),
            )

    candidates_df = filter_possible_matches(
        open_tickets_df, customers_df, ["customer_id"]
    )
    return sink.start(
        "ticket_alerts",
        deduplicate_stream(candidates_df),
        process_batch,
        owns=[TICKET_ALERTS],
    )


def maintain_profile(
    inbox: Inbox, sink: Sink, as_of: date | None = None
) -> StreamingQuery:
    """Incrementally update the customer profile from all four feeds. `as_of` defaults to today.

    Metrics for unknown customer IDs are retained and added to the profile when the customer record arrives.
    """

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with staged(txn.spark, batch_df) as staged_df:
            merges.merge_feeds(
                txn,
                lambda feed: demultiplex_batch(staged_df, feed.name),
                as_of or date.today(),
            )

    return sink.start(
        "profile",
        multiplex_streams(**{feed.name: inbox.rows(feed) for feed in PROFILE_FEEDS}),
        merge_batch,
    )
