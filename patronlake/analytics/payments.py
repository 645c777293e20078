"""Order payment reconciliation and per-customer payment metrics.

Payments are aggregated per order before any join, so an order is one row regardless of its retry count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when, zeroifnull

from patronlake.functions import money
from patronlake.functions.text import upper_trimmed
from patronlake.plans.silver import counts_as_spend


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Compute payment counts, exact totals and the latest successful payment date per order.

    Duplicate rows count once. Rows with a null or negative amount are excluded.
    """
    status = col("payment_status")
    amount = col("payment_amount")
    is_successful = status == "SUCCESS"
    is_refunded = status == "REFUNDED"
    return (
        payments.filter((amount >= 0) & isnotnull("order_id"))
        .distinct()
        .groupBy("order_id")
        .agg(
            count_if(is_successful).alias("successful_payments"),
            count_if(status == "FAILED").alias("failed_payments"),
            count_if(is_refunded).alias("refunded_payments"),
            F.sum(when(is_successful, amount)).alias("paid"),
            F.sum(when(is_refunded, amount)).alias("refunded"),
            F.max(when(is_successful, col("payment_date"))).alias("last_payment_date"),
        )
    )


def reconcile_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the amounts due, paid and refunded and the reconciliation outcome for every order id in either table.

    `orders` must contain all deduplicated orders, so that cancelled orders match with zero due instead of as NO_ORDER.
    """
    is_active = counts_as_spend(upper_trimmed("order_status"))
    amounts_due = orders.filter(isnotnull("order_id")).select(
        "order_id", when(is_active, col("order_amount")).otherwise(0).alias("due")
    )
    due, paid, refunded = map(zeroifnull, ("due", "paid", "refunded"))
    balance = due - paid + refunded
    outcome = (
        when(isnull("due"), "NO_ORDER")
        .when(balance == 0, "SETTLED")
        .when(balance < 0, "OVERPAID")
        .when(paid == 0, "UNPAID")
        .otherwise("UNDERPAID")
    )
    return amounts_due.join(
        aggregate_payments_by_order(payments), "order_id", "full"
    ).select(
        "order_id",
        money.published(due).alias("amount_due"),
        money.published(paid).alias("amount_paid"),
        money.published(refunded).alias("amount_refunded"),
        zeroifnull("failed_payments").alias("failed_payments"),
        money.published(balance).alias("balance"),
        outcome.alias("outcome"),
    )


def payment_metrics(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute payment counts by status, net amount paid and latest successful payment date per ordering customer."""
    count_cols = ("successful_payments", "failed_payments", "refunded_payments")
    return (
        aggregate_payments_by_order(payments)
        .join(orders.filter(isnotnull("customer_id")), "order_id")
        .groupBy("customer_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            money.total(zeroifnull("paid") - zeroifnull("refunded")).alias("net_paid"),
            F.max("last_payment_date").alias("last_payment_date"),
        )
    )
