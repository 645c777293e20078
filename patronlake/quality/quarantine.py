"""Quarantine invalid rows so that the remaining data can pass the release gate.

The `validate_` functions defined here add a rejection `reason` column, which is null for valid rows.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from patronlake import tables as T
from patronlake.feeds import LOAD_DATE, TICKETS, WEB_EVENTS
from patronlake.functions.dates import date_desc_sort_key
from patronlake.operators.bloom import flag_possible_matches
from patronlake.operators.dedup import flag_best
from patronlake.operators.frames import union_with_labels, union_all
from patronlake.operators.joins import lookup
from patronlake.plans import refresh, silver
from patronlake.quality.gate import ReleaseResult, validate_and_publish
from patronlake.quality.suite import REPORTS_AREA
from patronlake.rules import DOMAINS
from patronlake.session import run_concurrently
from patronlake.sources.archive import Archive
from patronlake.sources.scratch import materialize
from patronlake.sources.warehouse import Snapshot, Warehouse

QUARANTINE = "quarantine"
QUARANTINE_RECONCILIATION = "quarantine_balance"

VALIDATED_TABLES = (
    T.SILVER_CUSTOMERS_DEDUP,
    T.SILVER_ORDERS,
    T.SILVER_TICKETS,
    T.SILVER_WEB_EVENTS,
)


class RowCountMismatchError(RuntimeError):
    """Raised when a table's valid and quarantined row counts do not sum to its original row count."""


def quarantine_and_release(
    warehouse: Warehouse, archive: Archive, as_of: date | None = None
) -> ReleaseResult:
    """Build the warehouse from valid rows only, and publish it if all checks pass.

    Rejected rows and a per-table row count reconciliation are written to the reports area. This reads the
    archive, because the load date is needed to identify the latest version of a ticket or event.
    """
    draft = warehouse.draft(f"screened-{uuid4().hex}")
    downstream_tables = (T.SILVER_ORDERS_ACTIVE, *T.GOLD_TABLES, T.PROFILE)
    refresh.build_tables(
        draft,
        [name for name in T.CORE_TABLES if name not in downstream_tables],
        archive,
    )
    input_snapshot = draft.snapshot()

    validated_tables = _validate_tables(input_snapshot, archive)
    with draft.change() as change, warehouse.area(REPORTS_AREA).change() as reports:
        quarantine_df = union_with_labels(
            "table_name",
            {name: _to_quarantine_records(df) for name, df in validated_tables.items()},
        )
        writes = [
            partial(
                change.replace,
                name,
                _kept(df).select(*input_snapshot.read(name).columns),
            )
            for name, df in validated_tables.items()
        ]
        run_concurrently(
            warehouse.spark,
            [*writes, partial(reports.replace, QUARANTINE, quarantine_df)],
        )
        reconciliation = reports.replace(
            QUARANTINE_RECONCILIATION,
            _reconcile_row_counts(input_snapshot, change, reports.read(QUARANTINE)),
        )
        if mismatches := reconciliation.filter(
            "silver_rows <> kept_rows + set_aside_rows"
        ).collect():
            raise RowCountMismatchError(str(mismatches))

    refresh.build_tables(draft, downstream_tables, as_of=as_of)
    return validate_and_publish(warehouse, draft, archive)


def validate_customers(customers: DataFrame) -> DataFrame:
    """Flag customers with a null id or an out-of-domain account status. A null status is allowed."""
    has_invalid_status = ~col("customer_status").isin(*DOMAINS["customer_status"])
    reason = when(isnull("customer_id"), "NULL_ID").when(
        has_invalid_status, "UNKNOWN_LABEL"
    )
    return customers.withColumn("reason", reason)


def validate_facts(
    facts: DataFrame, id_column: str, valid_customers: DataFrame
) -> DataFrame:
    """Flag orders, tickets or events with a null id or no matching valid customer."""
    customer_keys = valid_customers.select("customer_id", lit(True).alias("_known"))
    reason = when(isnull(id_column), "NULL_ID").when(
        isnull("_known"), "UNKNOWN_CUSTOMER"
    )
    return lookup(facts, customer_keys, ["customer_id"]).select(
        *facts.columns, reason.alias("reason")
    )


def validate_versioned_facts(
    facts: DataFrame, id_column: str, label_column: str, valid_customers: DataFrame
) -> DataFrame:
    """Apply `validate_facts` to tickets or events, and also flag invalid labels and superseded versions.

    Only the latest valid row per id, by load date, passes. Most rows have a unique id and a valid
    customer, so only the potentially invalid rows are joined and ranked.
    """
    has_invalid_label = isnull(label_column) | ~col(label_column).isin(
        *DOMAINS[label_column]
    )
    duplicate_ids = materialize(
        facts.groupBy(id_column).count().filter(col("count") > 1).select(id_column)
    )
    customer_ids = facts.select("customer_id").distinct()
    unmatched_customer_ids = materialize(
        customer_ids.join(valid_customers, "customer_id", "left_anti")
    )
    flagged_df = flag_possible_matches(facts, duplicate_ids, [id_column], "_repeated")
    flagged_df = flag_possible_matches(
        flagged_df, unmatched_customer_ids, ["customer_id"], "_stranger"
    )
    needs_validation = (
        col("_repeated") | col("_stranger") | isnull(id_column) | has_invalid_label
    )
    valid_df = flagged_df.filter(~needs_validation).select(*facts.columns)
    suspect_df = materialize(flagged_df.filter(needs_validation).select(*facts.columns))

    df = _add_rejection_reason(
        validate_facts(suspect_df, id_column, valid_customers),
        has_invalid_label,
        "UNKNOWN_LABEL",
    )
    df = flag_best(
        df, [id_column, "reason"], date_desc_sort_key(LOAD_DATE), flag="_current"
    )
    return union_all(
        [
            _add_rejection_reason(df, ~col("_current"), "SUPERSEDED").drop("_current"),
            valid_df,
        ]
    )


def _validate_tables(snapshot: Snapshot, archive: Archive) -> Mapping[str, DataFrame]:
    customers = validate_customers(snapshot.read(T.SILVER_CUSTOMERS_DEDUP))
    valid_customers = _kept(customers)
    tickets = silver.clean_tickets(archive.deliveries(TICKETS))
    events = silver.clean_events(archive.deliveries(WEB_EVENTS))
    facts = run_concurrently(
        snapshot.spark,
        [
            lambda: materialize(
                validate_facts(
                    snapshot.read(T.SILVER_ORDERS), "order_id", valid_customers
                )
            ),
            lambda: materialize(
                validate_versioned_facts(
                    tickets, "ticket_id", "ticket_status", valid_customers
                )
            ),
            lambda: materialize(
                validate_versioned_facts(
                    events, "event_id", "event_type", valid_customers
                )
            ),
        ],
    )
    return dict(zip(VALIDATED_TABLES, [customers, *facts], strict=True))


def _add_rejection_reason(
    rows: DataFrame, is_invalid: Column, reason: str
) -> DataFrame:
    return rows.withColumn("reason", coalesce("reason", when(is_invalid, reason)))


def _kept(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(isnull("reason")).drop("reason")


def _to_quarantine_records(validated_df: DataFrame) -> DataFrame:
    data_columns = validated_df.drop("reason").columns
    return validated_df.filter(isnotnull("reason")).select(
        "reason",
        col(data_columns[0]).alias("row_id"),
        to_json(struct(*data_columns)).alias("record"),
    )


def _reconcile_row_counts(
    before: Snapshot, after: Snapshot, quarantine_df: DataFrame
) -> DataFrame:
    def build_row_indicators(snapshot: Snapshot, column: str) -> DataFrame:
        return union_with_labels(
            "table_name",
            {
                name: snapshot.read(name).select(lit(1).alias(column))
                for name in VALIDATED_TABLES
            },
        )

    quarantine_indicators = quarantine_df.select(
        "table_name", lit(1).alias("set_aside_rows")
    )
    indicators = union_all(
        [
            build_row_indicators(before, "silver_rows"),
            build_row_indicators(after, "kept_rows"),
            quarantine_indicators,
        ]
    )
    return indicators.groupBy("table_name").agg(
        *(count(name).alias(name) for name in indicators.columns[1:])
    )
