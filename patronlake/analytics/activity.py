"""Customer activity days, sessionized activity periods and rolling active customer counts.

Inputs are first deduplicated to one row per customer and day, so each customer's window partition
is bounded by the number of calendar days.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    lag,
    lead,
    least,
    lit,
    when,
)

from patronlake import tables as T
from patronlake.operators.frames import explode_records, union_all
from patronlake.rules import STANDARD_ACTIVITY, STRICT_ACTIVITY

ACTIVITY_INPUTS = (
    T.SILVER_CUSTOMERS_DEDUP,
    T.SILVER_ORDERS_ACTIVE,
    T.SILVER_TICKETS,
    T.SILVER_WEB_EVENTS,
)

# Number of days a customer counts as active for each metric, including the activity day itself.
ACTIVITY_WINDOW_DAYS = {
    "active_that_day": 1,
    "active_30": STRICT_ACTIVITY.active_days + 1,
    "active_90": STANDARD_ACTIVITY.active_days + 1,
}


def get_activity_days(
    customers: DataFrame,
    active_orders: DataFrame,
    tickets: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Return one row per known customer and `day` with an order, ticket or web event."""
    sources = (
        (active_orders, "order_date"),
        (tickets, "ticket_date"),
        (events, "event_date"),
    )
    activity_days = union_all(
        df.select("customer_id", col(date_col).alias("day")) for df, date_col in sources
    )
    return (
        activity_days.dropna()
        .distinct()
        .join(customers.select("customer_id"), "customer_id")
    )


def activity_spells(
    activity_days: DataFrame, max_gap_days: int = STANDARD_ACTIVITY.active_days
) -> DataFrame:
    """Sessionize each customer's activity days, splitting on gaps longer than `max_gap_days`."""
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    is_reactivation = col("gap") > max_gap_days
    return (
        activity_days.withColumn(
            "gap", datediff("day", lag("day").over(customer_window))
        )
        .withColumn("spell_no", count_if(is_reactivation).over(customer_window) + 1)
        .groupBy("customer_id", "spell_no")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("active_days"),
            F.max(when(is_reactivation, col("gap"))).alias("days_away"),
        )
    )


def rolling_active_customers(
    activity_days: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute exact daily active customer counts over a date range for each window in `ACTIVITY_WINDOW_DAYS`.

    Each activity day starts an interval that ends at the customer's next activity or when the window
    expires. A customer's intervals never overlap, so a running sum of start and end deltas counts each
    customer once, without exploding every row across all days of the window.
    """
    lookback = timedelta(days=max(ACTIVITY_WINDOW_DAYS.values()))
    next_day = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    intervals = (
        activity_days.filter(col("day").between(start_date - lookback, end_date))
        .withColumn("length", least(datediff(next_day, "day"), lit(lookback.days)))
        .groupBy("day", "length")
        .count()
    )
    date_spine = activity_days.sparkSession.range(
        (end_date - start_date).days + 1
    ).select(
        date_add(lit(start_date), col("id").cast("int")).alias("day"),
        lit(0).alias("count"),
    )
    deltas = explode_records(
        {"measure": measure, "report_date": day, "step": delta}
        for measure, window_days in ACTIVITY_WINDOW_DAYS.items()
        for day, delta in (
            (col("day"), col("count")),
            (date_add("day", least("length", lit(window_days))), -col("count")),
        )
    )
    return (
        union_all([intervals, date_spine])
        .select(deltas)
        .groupBy("measure", "report_date")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "active",
            F.sum("step").over(Window.partitionBy("measure").orderBy("report_date")),
        )
        .filter(col("report_date").between(start_date, end_date))
        .groupBy("report_date")
        .agg(
            *(
                F.max(when(col("measure") == name, col("active"))).alias(name)
                for name in ACTIVITY_WINDOW_DAYS
            )
        )
    )
