"""The 41 data quality checks a warehouse must pass, plus two smaller suites built from the same rules."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if

from patronlake import tables as T
from patronlake.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDERS,
    PROFILE_FEEDS,
    TICKETS,
    WEB_EVENTS,
)
from patronlake.plans.gold import EVENT_TYPE_COUNTS, TICKET_COUNT_SPEC
from patronlake.quality import checks as kinds
from patronlake.quality.checks import Check, run_checks
from patronlake.rules import DOMAINS, SEGMENTS, STANDARD_ACTIVITY
from patronlake.session import run_concurrently
from patronlake.sources import Source
from patronlake.sources.warehouse import MissingTableError, Warehouse

# Reports are stored in a separate area so that running checks never changes what consumers see.
REPORTS_AREA = "reports"
QUALITY_REPORT = "quality_report"

# Columns that downstream consumers of the data product depend on.
REQUIRED_PROFILE_COLUMNS = (
    "customer_id",
    "total_orders",
    "total_spend",
    "average_order_value",
    "first_order_date",
    "last_order_date",
    "open_tickets_count",
    "resolved_tickets_count",
    "web_events",
    "customer_segment",
    "customer_activity_status",
)


def bronze_checks() -> list[Check]:
    """Return completeness checks for the bronze load."""
    return [
        *(kinds.not_empty(feed.bronze_table) for feed in FEEDS),
        *(
            kinds.same_row_count(
                f.bronze_table, "row_count_matches_source", f.source_table
            )
            for f in FEEDS
        ),
        kinds.required_columns(CUSTOMERS.bronze_table, CUSTOMERS.columns),
    ]


def silver_checks() -> list[Check]:
    """Return checks for unique keys, standardized values, valid amounts and referential integrity."""
    customers = T.SILVER_CUSTOMERS_DEDUP
    return [
        *_build_cleaning_checks(
            customers,
            T.SILVER_ORDERS,
            T.SILVER_ORDERS_ACTIVE,
            T.SILVER_TICKETS,
            T.SILVER_WEB_EVENTS,
        ),
        kinds.no_more_rows_than(
            customers, "row_count_at_most_bronze", CUSTOMERS.bronze_table
        ),
    ]


def gold_checks() -> list[Check]:
    """Return checks for one row per customer, non-negative metrics and totals that match their breakdowns."""
    status_columns = list(TICKET_COUNT_SPEC.by_label)
    return [
        kinds.unique(T.GOLD_ORDERS, "customer_id"),
        kinds.non_negative(T.GOLD_ORDERS, "spend_not_negative", ["total_spend"]),
        kinds.ratio(
            T.GOLD_ORDERS,
            "average_consistent",
            "average_order_value",
            "total_spend",
            "total_orders",
            0.01,
        ),
        kinds.parts_sum(
            T.GOLD_TICKETS, "statuses_sum_to_total", "ticket_counts", status_columns
        ),
        kinds.non_negative(T.GOLD_TICKETS, "counts_not_negative", status_columns),
        kinds.unique(T.GOLD_ENGAGEMENT, "customer_id"),
        kinds.parts_sum(
            T.GOLD_ENGAGEMENT,
            "types_sum_to_total",
            "web_events",
            list(EVENT_TYPE_COUNTS),
        ),
    ]


def product_checks() -> list[Check]:
    """Return checks for the data product's required columns, grain, accepted values and internal consistency."""
    metric_columns = ["total_spend", "total_orders", "average_order_value"]
    status_column = "customer_activity_status"
    return [
        kinds.required_columns(T.PROFILE, REQUIRED_PROFILE_COLUMNS),
        kinds.unique(T.PROFILE, "customer_id"),
        kinds.same_row_count(
            T.PROFILE, "row_count_matches_customers", T.SILVER_CUSTOMERS_DEDUP
        ),
        kinds.not_null(T.PROFILE, "id_not_null", "customer_id"),
        kinds.non_negative(T.PROFILE, "metrics_not_negative", metric_columns),
        kinds.accepted_values(
            T.PROFILE,
            "segment_accepted",
            "customer_segment",
            SEGMENTS.labels,
            allow_null=False,
        ),
        kinds.accepted_values(
            T.PROFILE,
            "activity_status_accepted",
            status_column,
            STANDARD_ACTIVITY.labels,
            allow_null=False,
        ),
        kinds.not_null(T.PROFILE, "activity_status_not_null", status_column),
        kinds.ordered_dates(
            T.PROFILE, "order_dates_ordered", "first_order_date", "last_order_date"
        ),
        kinds.implication(
            T.PROFILE,
            "no_orders_no_spend",
            metric_columns,
            given=col("total_orders") == 0,
            then=(col("total_spend") == 0) & (col("average_order_value") == 0),
        ),
    ]


def all_checks() -> list[Check]:
    """Return the full check suite."""
    return [*bronze_checks(), *silver_checks(), *gold_checks(), *product_checks()]


def quick_checks() -> list[Check]:
    """Return five smoke checks to run first after a silver build."""
    customers = T.SILVER_CUSTOMERS_DEDUP
    return [
        kinds.foreign_key(T.SILVER_ORDERS, "orphan_orders", "customer_id", customers),
        kinds.foreign_key(T.SILVER_TICKETS, "orphan_tickets", "customer_id", customers),
        kinds.not_null(customers, "null_customer_ids", "customer_id"),
        kinds.unique(customers, "customer_id", "duplicate_customer_ids"),
        kinds.non_negative(T.SILVER_ORDERS, "negative_orders", ["order_amount"]),
    ]


def check_warehouse(
    warehouse: Warehouse, checks: Sequence[Check], source: Source | None = None
) -> DataFrame:
    """Run checks against the persisted tables. The bronze checks also count the records in `source`.

    A source file that is missing or could not be loaded fails only its feed's row count check.
    """
    snapshot = warehouse.snapshot()
    if not snapshot.tables:
        raise MissingTableError(
            f"There is no warehouse at {warehouse.root}. Run a refresh first."
        )
    required_tables = {table for check in checks for table in check.tables}
    names = [name for name in snapshot.tables if name in required_tables]
    tables = dict(
        zip(
            names,
            run_concurrently(
                warehouse.spark, (partial(snapshot.read, name) for name in names)
            ),
        )
    )
    available_feeds = [
        feed
        for feed in FEEDS
        if source and feed.source_table in required_tables and source.has(feed)
    ]
    row_count_fns = {
        feed.source_table: partial(source.count_records, feed)
        for feed in available_feeds
    }
    return run_checks(warehouse.spark, checks, tables, row_count_fns)


def check_source(source: Source) -> DataFrame:
    """Run the silver layer's checks on the raw feeds to show what cleaning has to fix."""
    orders = ORDERS.source_table
    checks = _build_cleaning_checks(
        CUSTOMERS.source_table,
        orders,
        orders,
        TICKETS.source_table,
        WEB_EVENTS.source_table,
    )
    return run_checks(
        source.spark,
        checks,
        {feed.source_table: source.rows(feed) for feed in PROFILE_FEEDS},
    )


def write_quality_report(warehouse: Warehouse, source: Source) -> DataFrame:
    """Run the full suite, add per-layer totals and write the result to the warehouse's reports area."""
    window = Window.partitionBy("layer")
    report = check_warehouse(warehouse, all_checks(), source).withColumns(
        {
            "layer_checks": count("*").over(window),
            "layer_failed": count_if(~col("passed")).over(window),
        }
    )
    return warehouse.area(REPORTS_AREA).replace(QUALITY_REPORT, report)


def _build_cleaning_checks(
    customers: str, orders: str, active_orders: str, tickets: str, events: str
) -> list[Check]:
    return [
        kinds.unique(customers, "customer_id"),
        kinds.not_null(customers, "id_not_null", "customer_id"),
        kinds.lowercase(customers, "email_lowercase", "email"),
        kinds.not_null(customers, "phone_not_null", "phone"),
        kinds.accepted_values(
            customers, "status_accepted", "customer_status", DOMAINS["customer_status"]
        ),
        kinds.unique(orders, "order_id"),
        kinds.non_negative(orders, "amount_not_negative", ["order_amount"]),
        kinds.forbidden_value(
            active_orders, "no_cancelled", "order_status", "CANCELLED"
        ),
        kinds.accepted_values(
            tickets, "status_accepted", "ticket_status", DOMAINS["ticket_status"]
        ),
        kinds.foreign_key(orders, "customer_exists", "customer_id", customers),
        kinds.foreign_key(tickets, "customer_exists", "customer_id", customers),
        kinds.foreign_key(events, "customer_exists", "customer_id", customers),
    ]
