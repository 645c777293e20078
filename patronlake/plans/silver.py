"""Silver layer: standardise labels, filter invalid amounts, and deduplicate customers and orders.

Columns that a function does not reference, such as the load date, pass through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from patronlake.functions.contacts import normalized_phone, phone_or_unknown
from patronlake.functions.dates import date_desc_sort_key
from patronlake.functions.text import (
    lower_trimmed,
    normalize_label,
    trimmed,
    upper_trimmed,
)
from patronlake.operators.dedup import deduplicate_by_key
from patronlake.rules import DOMAINS


def clean_customers(customers: DataFrame) -> DataFrame:
    """Trim ids and names, normalise email, state and status, and fill missing phones with a default."""
    return standardize(customers, "customer_status").withColumns(
        {
            "customer_id": trimmed("customer_id"),
            "first_name": trimmed("first_name"),
            "last_name": trimmed("last_name"),
            "email": lower_trimmed("email"),
            "phone": phone_or_unknown("phone"),
            "state": upper_trimmed("state"),
        }
    )


def dedup_customers(cleaned: DataFrame) -> DataFrame:
    """Deduplicate by customer id, keeping the latest registration."""
    return deduplicate_by_key(
        cleaned, ["customer_id"], date_desc_sort_key("registration_date")
    )


def phone_digits(customers: DataFrame) -> DataFrame:
    """Return each customer's phone and its digits-only form, for dialling and matching."""
    return customers.select(
        "customer_id", "phone", normalized_phone("phone").alias("phone_digits")
    )


def has_valid_amount() -> Column:
    """Return a predicate that is true for a non-negative order amount and null for a null amount."""
    return col("order_amount") >= 0


def dedup_orders(orders: DataFrame, **totals: Column) -> DataFrame:
    """Return the latest valid row per order, unmodified, with optional aggregates over its valid rows.

    Invalid amounts are filtered out first, so that a negative correction cannot replace a valid row.
    """
    return deduplicate_by_key(
        orders.filter(has_valid_amount()),
        ["order_id"],
        date_desc_sort_key("order_date"),
        **totals
    )


def counts_as_spend(status: Column) -> Column:
    """Return a predicate that is true for a standardised status other than CANCELLED and null for a null status."""
    return status != "CANCELLED"


def active_orders(deduplicated: DataFrame) -> DataFrame:
    """Return the orders that count as spend.

    Run this after deduplication, so that a cancellation removes the order instead of exposing an
    older version of it.
    """
    return standardize(deduplicated, "order_status").filter(
        counts_as_spend(col("order_status"))
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """Standardise the payment status, keeping all rows."""
    return standardize(payments, "payment_status")


def clean_tickets(tickets: DataFrame) -> DataFrame:
    """Standardise the ticket category and status, keeping all rows."""
    return standardize(tickets, "category", "ticket_status")


def clean_events(events: DataFrame) -> DataFrame:
    """Standardise the web event type and channel, keeping all rows."""
    return standardize(events, "event_type", "channel")


def standardize(df: DataFrame, *label_columns: str) -> DataFrame:
    """Trim and upper-case label columns. Out-of-domain values are kept for the quality checks to report."""
    return df.withColumns(
        {name: normalize_label(col(name), DOMAINS[name]) for name in label_columns}
    )
