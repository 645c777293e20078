"""Change history for customer attributes and profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from patronlake.functions import money
from patronlake.operators.changes import changed_columns, diff_rows
from patronlake.operators.dedup import deduplicate_by_key
from patronlake.operators.frames import union_all
from patronlake.operators.joins import as_of_join
from patronlake.sources.warehouse import Warehouse

CUSTOMER_HISTORY = "customer_history"
ORDER_FACTS = "order_facts"
PROFILE_CHANGE_FEED = "profile_change_feed"

TRACKED_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "state",
    "customer_status",
)


def customer_history(cleaned_customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer history, with each version valid from its registration date until the next.

    Rows are first deduplicated by customer and day, which limits each window partition to one row per date.
    """
    dedup_keys = ["customer_id", "registration_date"]
    customer_window = Window.partitionBy("customer_id").orderBy("registration_date")
    tracked_values = struct(*TRACKED_COLUMNS)
    valid_to = lead("registration_date").over(customer_window)
    return (
        deduplicate_by_key(cleaned_customers.dropna(subset=dedup_keys), dedup_keys)
        .withColumn(
            "is_repeat",
            equal_null(tracked_values, lag(tracked_values).over(customer_window)),
        )
        .filter(~col("is_repeat"))
        .select(
            "customer_id",
            row_number().over(customer_window).cast("long").alias("version_no"),
            *TRACKED_COLUMNS,
            col("registration_date").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def diff_profiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the customers that differ between two versions of the profile table, with the changed columns."""
    old_spend, new_spend = (
        zeroifnull(money.to_exact_decimal(col(f"{side}.total_spend")))
        for side in ("old", "new")
    )
    return diff_rows(old, new, ["customer_id"]).select(
        coalesce("new.customer_id", "old.customer_id").alias("customer_id"),
        "change_type",
        changed_columns(new.columns).alias("changed_columns"),
        col("old.customer_segment").alias("old_segment"),
        col("new.customer_segment").alias("new_segment"),
        col("old.customer_activity_status").alias("old_activity_status"),
        col("new.customer_activity_status").alias("new_activity_status"),
        money.published(new_spend - old_spend).alias("spend_change"),
    )


def order_facts(active_orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each order to the customer version valid on the order date. If none matches, `outcome` gives the reason."""
    version_columns = ("version_no", "state", "customer_status")
    # An empty sentinel version that precedes all dates lets the same sort detect whether a customer has any history.
    sentinel_day = lit(-(2**40))
    dated_versions = versions.select(
        "customer_id",
        unix_date("valid_from").cast("long").alias("since"),
        *version_columns,
    )
    sentinel_versions = versions.filter(col("version_no") == 1).select(
        "customer_id", sentinel_day.alias("since")
    )
    orders = active_orders.withColumn(
        "day", coalesce(unix_date("order_date"), sentinel_day)
    )
    outcome = (
        when(isnull("since"), "NO_HISTORY")
        .when(isnull("order_date"), "NO_DATE")
        .when(isnull("version_no"), "BEFORE_FIRST_VERSION")
        .otherwise("LINKED")
    )
    joined = as_of_join(
        orders,
        union_all([dated_versions, sentinel_versions]),
        ["customer_id"],
        "day",
        "since",
    )
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_amount",
        *version_columns,
        outcome.alias("outcome"),
    )


def build_sales_mart(
    warehouse: Warehouse, cleaned_customers: DataFrame, active_orders: DataFrame
) -> DataFrame:
    """Overwrite the customer history and the order facts that reference it in one transaction, and return the facts."""
    with warehouse.change() as change:
        versions = change.replace(CUSTOMER_HISTORY, customer_history(cleaned_customers))
        return change.replace(ORDER_FACTS, order_facts(active_orders, versions))
