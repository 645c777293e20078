"""Streaming jobs for orders and payments."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from patronlake.feeds import ORDERS, PAYMENTS
from patronlake.functions.dates import date_desc_sort_key
from patronlake.functions.text import upper_trimmed
from patronlake.incremental import merges
from patronlake.operators.dedup import build_sort_struct
from patronlake.operators.frames import union_all
from patronlake.plans import silver
from patronlake.sources.warehouse import Transaction
from patronlake.streaming.inbox import Inbox
from patronlake.streaming.runner import Sink

PAYMENT_STATES = "order_payment_states"

PAYMENT_TERM_DAYS = 7

_STATES_AS_OF = f"{PAYMENT_STATES} as_of"


def maintain_order_metrics(inbox: Inbox, sink: Sink) -> StreamingQuery:
    """Incrementally update the order tables and gold order metrics, applying corrections and cancellations.

    The stored orders serve as state, since applying a correction requires the previous version of the order.
    """
    return sink.start("order_metrics", inbox.rows(ORDERS), merges.merge_order_metrics)


def match_payments(
    inbox: Inbox, sink: Sink, as_of: date | None = None
) -> StreamingQuery:
    """Track whether each active order was paid by its due date. `as_of` defaults to today.

    A stream-stream join would keep every payment attempt in state and could not retract an order. A single
    aggregation over both streams keeps one row per order instead: its top-ranked version and its
    earliest successful payment, regardless of arrival order.
    """
    version = build_sort_struct([date_desc_sort_key("order_date")], ORDERS.columns[1:])
    orders_df = (
        inbox.rows(ORDERS)
        .filter(silver.has_valid_amount())
        .select("order_id", version.alias("version"))
    )
    successful_payments_df = (
        silver.clean_payments(inbox.rows(PAYMENTS))
        .filter((col("payment_status") == "SUCCESS") & (col("payment_amount") > 0))
        .select("order_id", "payment_date")
    )
    is_payable = silver.counts_as_spend(
        upper_trimmed("version.order_status")
    ) & isnotnull("version.order_date")
    matches_df = (
        union_all([orders_df, successful_payments_df])
        .filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.min("version").alias("version"), F.min("payment_date").alias("paid_date")
        )
        .select(
            "order_id",
            "version.customer_id",
            date_add("version.order_date", PAYMENT_TERM_DAYS).alias("due_date"),
            "paid_date",
            (~coalesce(is_payable, lit(False))).alias("gone"),
        )
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        as_of_date = as_of or date.today()
        state = payment_state(as_of_date)
        if (
            txn.marks.get(_STATES_AS_OF, as_of_date.isoformat())
            != as_of_date.isoformat()
        ):
            stale_df = txn.read(PAYMENT_STATES).filter(col("payment_state") != state)
            txn.upsert(
                PAYMENT_STATES,
                stale_df.withColumn("payment_state", state),
                ["order_id"],
            )
        txn.upsert(
            PAYMENT_STATES,
            batch_df.withColumn("payment_state", state),
            ["order_id"],
            delete_if="gone",
        )
        txn.marks[_STATES_AS_OF] = as_of_date.isoformat()

    return sink.start("payment_match", matches_df, process_batch, owns=[PAYMENT_STATES])


def payment_state(as_of: date) -> Column:
    """Classify a paid order as ON_TIME or LATE, and an unpaid one as WAITING, or OVERDUE after its due_date."""
    return (
        when(col("paid_date") <= col("due_date"), "ON_TIME")
        .when(isnotnull("paid_date"), "LATE")
        .when(col("due_date") < as_of, "OVERDUE")
        .otherwise("WAITING")
    )
