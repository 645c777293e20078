"""Incremental merge steps shared by batch and streaming jobs.

Each step runs inside a warehouse transaction, writes only the rows affected by the batch, and passes
the affected customers to the next step. The steps work on both an empty warehouse and a fully
refreshed one.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bool_and,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from patronlake import tables as T
from patronlake.feeds import CUSTOMERS, ORDERS, TICKETS, WEB_EVENTS, Feed
from patronlake.functions import money
from patronlake.functions.dates import days_before
from patronlake.functions.labels import activity_status
from patronlake.functions.text import upper_trimmed
from patronlake.operators.changes import DELETE, to_change_log, classify_changes
from patronlake.operators.frames import union_all
from patronlake.operators.joins import semi_join
from patronlake.operators.narrowing import build_key_filter
from patronlake.operators.tally import DistinctCountSpec
from patronlake.plans import gold, profile, silver
from patronlake.plans.lineage import PROFILE_INPUTS
from patronlake.plans.refresh import AS_OF
from patronlake.rules import STANDARD_ACTIVITY, STRICT_ACTIVITY, RecencyRule
from patronlake.session import run_concurrently
from patronlake.sources.scratch import staged
from patronlake.sources.warehouse import Transaction, MissingTableError

# Tables required to compute the next version of the data product.
STATE_TABLES = (
    T.SILVER_CUSTOMERS_DEDUP,
    T.SILVER_ORDERS,
    T.SILVER_ORDERS_ACTIVE,
    T.SILVER_TICKETS,
    T.SILVER_WEB_EVENTS,
    *T.GOLD_TABLES,
    T.PROFILE,
)

# Merge lookup key for each table. Compacting a table by this column lets reads skip most of its data.
LOOKUP_COLUMNS = {
    **dict.fromkeys(
        (
            T.SILVER_CUSTOMERS_DEDUP,
            T.SILVER_ORDERS_ACTIVE,
            *T.GOLD_TABLES,
            *T.DATA_PRODUCT_TABLES,
        ),
        "customer_id",
    ),
    T.SILVER_ORDERS: "order_id",
    T.SILVER_TICKETS: "ticket_id",
    T.SILVER_WEB_EVENTS: "event_id",
}

# Amounts published as doubles are accurate to the cent up to this limit.
_MAX_EXACT_SPEND = 1e13


def merge_feeds(
    change: Transaction, raw_rows: Callable[[Feed], DataFrame], as_of: date
) -> None:
    """Merge new rows from the four source feeds concurrently, then update the data product."""
    _require_all_or_none(change, STATE_TABLES)
    merge_steps = [
        lambda: merge_customers(change, raw_rows(CUSTOMERS)),
        lambda: merge_order_metrics(change, raw_rows(ORDERS)),
        lambda: merge_tickets(change, raw_rows(TICKETS)),
        lambda: merge_events(change, raw_rows(WEB_EVENTS)),
    ]
    merge_profiles(change, run_concurrently(change.spark, merge_steps), as_of)


def merge_customers(change: Transaction, raw_customers: DataFrame) -> DataFrame:
    """Upsert raw customer rows into the deduplicated table and return the inserted or updated rows."""
    cleaned = silver.clean_customers(raw_customers)
    candidates = _union_with_existing_rows(
        change, T.SILVER_CUSTOMERS_DEDUP, cleaned, "customer_id"
    )
    updates = silver.dedup_customers(candidates).filter("is_new").drop("is_new")
    return change.upsert(T.SILVER_CUSTOMERS_DEDUP, updates, ["customer_id"])


@contextmanager
def merged_orders(change: Transaction, raw_orders: DataFrame) -> Iterator[DataFrame]:
    """Merge raw order rows into both order tables and yield the changes to the active orders.

    The changes have the `diff_rows` schema and are only readable inside the `with` block. Cancelled orders
    stay in the deduplicated table so that a late-arriving older version cannot reactivate them.
    """
    _require_all_or_none(change, [T.SILVER_ORDERS, T.SILVER_ORDERS_ACTIVE])
    order_struct = struct(*ORDERS.columns)
    candidates = _union_with_existing_rows(
        change, T.SILVER_ORDERS, raw_orders, "order_id"
    )
    deduplicated = silver.dedup_orders(
        candidates, old=any_value(when(~col("is_new"), order_struct), ignoreNulls=True)
    )
    with staged(
        change.spark,
        deduplicated.filter("is_new").select("old", order_struct.alias("new")),
    ) as versions:
        order_changes = classify_changes(
            versions.withColumns(
                {side: _order_if_active(side) for side in ("old", "new")}
            )
        )
        active_updates = (
            to_change_log(order_changes)
            .withColumn("gone", col("change_type") == DELETE)
            .drop("change_type")
        )
        upserts = [
            lambda: change.upsert(
                T.SILVER_ORDERS, versions.select("new.*"), ["order_id"]
            ),
            lambda: change.upsert(
                T.SILVER_ORDERS_ACTIVE, active_updates, ["order_id"], delete_if="gone"
            ),
        ]
        run_concurrently(change.spark, upserts)
        yield order_changes


def merge_order_metrics(change: Transaction, raw_orders: DataFrame) -> DataFrame:
    """Merge raw order rows into the silver and gold tables and return the affected customer ids.

    New orders are added to the existing metrics incrementally. First and last order dates cannot be retracted,
    so metrics are recomputed for customers with an updated or deleted order. They are also recomputed for a
    customer who may own the order with a null id, which counts in the average but not in total_orders.
    """
    _require_all_or_none(change, [T.SILVER_ORDERS_ACTIVE, T.GOLD_ORDERS])
    with merged_orders(change, raw_orders) as order_changes:
        new_orders = order_changes.filter(isnotnull("new.customer_id")).select("new.*")
        deltas = gold.order_metrics(new_orders)
        existing_metrics = build_key_filter(new_orders, "customer_id")(
            change.read_or_empty(T.GOLD_ORDERS, deltas)
        )
        spend = col("total_spend")
        is_additive = (spend > 0) & (spend < _MAX_EXACT_SPEND)
        is_additive &= equal_null(
            "average_order_value",
            _average_order_value(money.to_exact_decimal(spend), col("total_orders")),
        )
        partial_metrics = union_all(
            [
                deltas.unionByName(
                    existing_metrics.join(deltas, "customer_id", "left_semi")
                ).withColumn("adds_up", is_additive),
                order_changes.select(
                    "old.customer_id", lit(False).alias("adds_up")
                ).dropna(),
            ]
        )
        with staged(change.spark, _combine_order_metrics(partial_metrics)) as combined:
            ids_to_recompute = combined.filter(~col("adds_up")).select("customer_id")
            recomputed = gold.order_metrics(
                build_key_filter(ids_to_recompute, "customer_id")(
                    change.read(T.SILVER_ORDERS_ACTIVE)
                )
            )
            metrics = (
                combined.filter("adds_up")
                .drop("adds_up")
                .unionByName(ids_to_recompute.join(recomputed, "customer_id", "left"))
            )
            updates = metrics.withColumn("gone", isnull("total_orders"))
            return change.upsert(
                T.GOLD_ORDERS, updates, ["customer_id"], delete_if="gone"
            ).select("customer_id")


def merge_tickets(change: Transaction, raw_tickets: DataFrame) -> DataFrame:
    """Merge raw ticket rows into the silver and gold tables and return the affected customer ids."""
    return _merge_count_metrics(
        change,
        T.SILVER_TICKETS,
        T.GOLD_TICKETS,
        gold.TICKET_COUNT_SPEC,
        silver.clean_tickets(raw_tickets),
    )


def merge_events(change: Transaction, raw_events: DataFrame) -> DataFrame:
    """Merge raw web event rows into the silver and gold tables and return the affected customer ids."""
    cleaned = silver.clean_events(raw_events)
    return _merge_count_metrics(
        change, T.SILVER_WEB_EVENTS, T.GOLD_ENGAGEMENT, gold.EVENT_COUNT_SPEC, cleaned
    )


def merge_profiles(
    change: Transaction, changed_customers: Sequence[DataFrame], as_of: date
) -> DataFrame:
    """Rebuild the profiles of changed customers and of those whose activity status changes with the new `as_of`."""
    products = {T.PROFILE: (profile.customer_profile, STANDARD_ACTIVITY)}
    if T.STRICT_PROFILE in change:
        products[T.STRICT_PROFILE] = (profile.strict_profile, STRICT_ACTIVITY)
    status_changes = []
    if (stored_as_of := change.marks.get(AS_OF)) and stored_as_of != as_of.isoformat():
        previous_as_of = date.fromisoformat(stored_as_of)
        rules = [rule for _, rule in products.values()]
        status_changes = [
            change.read(table).filter(
                _activity_statuses(date_column, previous_as_of, rules)
                != _activity_statuses(date_column, as_of, rules)
            )
            for table, date_column in zip(
                T.GOLD_TABLES, profile.LAST_DATE_COLUMNS, strict=True
            )
        ]
    change.marks[AS_OF] = as_of.isoformat()
    customer_ids = union_all(
        df.select("customer_id") for df in (*changed_customers, *status_changes)
    )
    with staged(change.spark, customer_ids.distinct()) as affected_ids:
        key_filter = build_key_filter(affected_ids, "customer_id")
        inputs = [
            semi_join(key_filter(change.read(name)), affected_ids, ["customer_id"])
            for name in PROFILE_INPUTS
        ]
        rebuilt = {name: build(*inputs, as_of) for name, (build, _) in products.items()}
        upserted = {
            name: change.upsert(name, df, ["customer_id"])
            for name, df in rebuilt.items()
        }
    return upserted[T.PROFILE]


def _combine_order_metrics(parts: DataFrame) -> DataFrame:
    """Aggregate partial order metrics per customer. `adds_up` is true if all of the parts are additive."""
    orders = F.sum("total_orders")
    spend = F.sum(money.to_exact_decimal(col("total_spend")))
    return parts.groupBy("customer_id").agg(
        orders.alias("total_orders"),
        money.published(spend).alias("total_spend"),
        _average_order_value(spend, orders).alias("average_order_value"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        bool_and("adds_up").alias("adds_up"),
    )


def _average_order_value(spend: Column, orders: Column) -> Column:
    return try_divide((spend * 100).cast("double"), orders * 100)


def _merge_count_metrics(
    change: Transaction,
    fact_table: str,
    metrics_table: str,
    spec: DistinctCountSpec,
    cleaned: DataFrame,
) -> DataFrame:
    """Append rows to the silver fact table and incrementally update the distinct counts.

    To detect resent items, only existing rows that may share an item id with the batch are read.
    """
    _require_all_or_none(change, [fact_table, metrics_table])
    existing_facts = change.read_or_empty(fact_table, cleaned)
    appended = change.append(fact_table, cleaned)
    possible_duplicates = build_key_filter(
        appended.select(spec.key, spec.item).dropna(), spec.item
    )(existing_facts)
    with staged(change.spark, spec.gains(appended, possible_duplicates)) as deltas:
        existing_metrics = build_key_filter(deltas, spec.key)(
            change.read_or_empty(metrics_table, deltas)
        ).join(deltas, spec.key, "left_semi")
        return change.upsert(
            metrics_table, spec.add(existing_metrics, deltas), [spec.key]
        ).select(spec.key)


def _require_all_or_none(change: Transaction, tables: Sequence[str]) -> None:
    missing = [table for table in tables if table not in change]
    if 0 < len(missing) < len(tables):
        raise MissingTableError(
            f"{change.warehouse.root} lacks {', '.join(missing)}. Run a full refresh first."
        )


def _union_with_existing_rows(
    change: Transaction, table: str, rows: DataFrame, key: str
) -> DataFrame:
    """Union incoming rows with the existing rows that have the same keys.

    `is_new` is the last column, so deduplication prefers an existing row over an identical resent one.
    """
    prefiltered = build_key_filter(rows, key)(change.read_or_empty(table, rows))
    existing = semi_join(prefiltered, rows.select(key).distinct(), [key])
    return existing.withColumn("is_new", lit(False)).unionByName(
        rows.withColumn("is_new", lit(True))
    )


def _order_if_active(order_column: str) -> Column:
    status = upper_trimmed(f"{order_column}.order_status")
    return when(
        silver.counts_as_spend(status),
        col(order_column).withField("order_status", status),
    )


def _activity_statuses(
    date_column: str, as_of: date, rules: Sequence[RecencyRule]
) -> Column:
    return array(
        *(activity_status(days_before(as_of, date_column), rule) for rule in rules)
    )
