"""Customer service reports: ticket lifecycle, backlog, open ticket queue and customer timeline."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    greatest,
    isnotnull,
    last,
    lit,
    nullifzero,
    row_number,
    when,
    zeroifnull,
)

from patronlake.feeds import LOAD_DATE, TICKETS
from patronlake.functions import money
from patronlake.functions.dates import days_before, date_desc_sort_key
from patronlake.operators.dedup import deduplicate_by_key, build_sort_struct
from patronlake.operators.frames import explode_records, union_with_labels
from patronlake.operators.joins import as_of_join, find_hot_keys, lookup
from patronlake.operators.ordering import (
    add_group_row_number,
    preceding_count,
    preceding_max,
    preceding_sum,
    add_running_totals,
)

SETTLED = ("CLOSED", "RESOLVED")

# Tie-breaker for rows with the same load date: the later lifecycle stage takes precedence.
STATUS_PRECEDENCE = (*SETTLED, "OPEN")

# A ticket is assumed to relate to an order placed at most this many days before it.
RELATED_ORDER_DAYS = 30


def ticket_lifecycle(ticket_history: DataFrame) -> DataFrame:
    """Return the latest record for each ticket, with its resolution time and reopened flag.

    Expects cleaned rows with load dates. Status changes have no timestamp, so the load date is used as a proxy.
    """
    status = col("ticket_status")
    load_date = col(LOAD_DATE)
    latest_tickets = deduplicate_by_key(
        ticket_history.filter(isnotnull("ticket_id")),
        ["ticket_id"],
        date_desc_sort_key(load_date),
        nullifzero(array_position(lit(list(STATUS_PRECEDENCE)), status)),
        resolved_date=F.min(when(status.isin(*SETTLED), load_date)),
        last_open=F.max(when(status == "OPEN", load_date)),
    )
    return latest_tickets.select(
        *TICKETS.columns,
        "resolved_date",
        datediff("resolved_date", "ticket_date").alias("days_to_resolve"),
        coalesce(col("last_open") > col("resolved_date"), lit(False)).alias("reopened"),
    )


def compute_ticket_backlog(ticket_history: DataFrame) -> DataFrame:
    """Count raised, settled, reopened and outstanding tickets per category for each day with a change.

    A ticket enters the backlog on its ticket date. Transitions between open and settled take effect on the
    later of the load date and the ticket date. The ticket date and category come from the first dated row,
    so later updates do not change earlier counts. Tickets without a date are excluded.
    """
    status = col("ticket_status")
    is_settled = col("is_settled")
    origin = when(
        isnotnull("ticket_date"),
        build_sort_struct([], [LOAD_DATE, "ticket_date", "category"]),
    )
    ticket_window = Window.partitionBy("ticket_id")
    ordered_window = ticket_window.orderBy(LOAD_DATE)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    # Aggregate to one row per ticket and load date to bound each window partition by the number of days.
    ticket_snapshots = (
        ticket_history.filter(isnotnull("ticket_id"))
        .groupBy("ticket_id", LOAD_DATE)
        .agg(
            bool_or(when(status.isin(*STATUS_PRECEDENCE), status.isin(*SETTLED))).alias(
                "is_settled"
            ),
            F.min(origin).alias("origin"),
        )
        .withColumns(
            {
                "origin": F.min("origin").over(ticket_window),
                "is_first": row_number().over(ordered_window) == 1,
                "was_settled": coalesce(
                    last(is_settled, ignorenulls=True).over(preceding_window),
                    lit(False),
                ),
            }
        )
        .filter(isnotnull("origin"))
    )
    raised_date = col("origin.ticket_date")
    transition = when(
        is_settled != col("was_settled"),
        when(is_settled, "settled").otherwise("reopened"),
    )
    backlog_events = explode_records(
        [
            {"day": raised_date, "movement": when(col("is_first"), "raised")},
            {"day": greatest(raised_date, col(LOAD_DATE)), "movement": transition},
        ]
    )
    cumulative_window = Window.partitionBy("category").orderBy("day")
    return (
        ticket_snapshots.select("origin.category", backlog_events)
        .filter(isnotnull("movement"))
        .groupBy("category", "day")
        .agg(
            *(
                count_if(col("movement") == name).alias(name)
                for name in ("raised", "settled", "reopened")
            )
        )
        .withColumn(
            "waiting",
            F.sum(col("raised") + col("reopened") - col("settled")).over(
                cumulative_window
            ),
        )
    )


def build_open_ticket_queue(
    lifecycle: DataFrame,
    active_orders: DataFrame,
    profile: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Rank open tickets per category by customer spend and ticket age, and attach the likely related order."""
    daily_orders = (
        active_orders.filter(isnotnull("order_id"))
        .groupBy("customer_id", "order_date")
        .agg(F.min("order_id").alias("recent_order_id"))
    )
    open_tickets = lifecycle.filter(col("ticket_status") == "OPEN").select(
        "ticket_id", "customer_id", "category", "ticket_date"
    )
    with_orders = as_of_join(
        open_tickets,
        daily_orders,
        ["customer_id"],
        "ticket_date",
        "order_date",
        within_days=RELATED_ORDER_DAYS,
    )
    customer_value = profile.select("customer_id", "customer_segment", "total_spend")
    queue = lookup(
        with_orders,
        customer_value,
        ["customer_id"],
        hot=find_hot_keys(open_tickets, ["customer_id"]),
    ).select(
        "ticket_id",
        "customer_id",
        "category",
        days_before(as_of or date.today(), "ticket_date").alias("age_days"),
        "customer_segment",
        "total_spend",
        "recent_order_id",
    )
    priority_order = [desc("total_spend"), desc("age_days"), asc("ticket_id")]
    return add_group_row_number(queue, ["category"], priority_order, "queue_position")


def build_customer_timeline(
    customers: DataFrame, active_orders: DataFrame, lifecycle: DataFrame
) -> DataFrame:
    """Build a timeline of each customer's orders and tickets, with running spend and days between entries."""
    common_cols = ("customer_id", "entry_id", "entry_date", "entry_status")
    orders = active_orders.select(
        "customer_id", "order_id", "order_date", "order_status", "order_amount"
    )
    tickets = lifecycle.select(
        "customer_id", "ticket_id", "ticket_date", "ticket_status"
    )
    entries = union_with_labels(
        "entry_kind",
        {
            "ORDER": orders.toDF(*common_cols, "amount"),
            "TICKET": tickets.toDF(*common_cols),
        },
    )
    with_running_totals = add_running_totals(
        lookup(entries, customers.select("customer_id"), ["customer_id"], "left_semi"),
        ["customer_id"],
        [asc_nulls_last("entry_date"), asc("entry_kind"), asc_nulls_last("entry_id")],
        earlier_entries=preceding_count(),
        earlier_spend=preceding_sum(col("amount")),
        previous_date=preceding_max(col("entry_date")),
    )
    return with_running_totals.select(
        "customer_id",
        (col("earlier_entries") + 1).alias("entry_no"),
        "entry_kind",
        "entry_id",
        "entry_date",
        "entry_status",
        "amount",
        money.published(col("earlier_spend") + zeroifnull("amount")).alias(
            "running_spend"
        ),
        datediff("entry_date", "previous_date").alias("days_since_previous"),
    )
