"""Ingest a delivery: load valid lines into the bronze tables and quarantine the rest."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, get, isnull, lit, size, when

from patronlake.feeds import FEEDS, Feed
from patronlake.functions.fields import read_amount, read_date, split_line
from patronlake.landing.lines import (
    FILE_KEY,
    declared_columns,
    parse_headers,
    is_data_line,
)
from patronlake.operators.joins import lookup
from patronlake.session import run_concurrently
from patronlake.sources.scratch import materialize
from patronlake.sources.warehouse import Warehouse

LOADED = "LOADED"

QUARANTINE = "landing_quarantine"
LOADED_FILES = "landing_files"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with its validation `outcome` and, if valid, its parsed fields, date and amount."""
    valid_headers = parse_headers(lines).filter(col("header") == declared_columns())
    column_counts = valid_headers.select(*FILE_KEY, size("header").alias("width"))
    date_text = _get_feed_field(lambda feed: feed.date_column)
    amount_text = _get_feed_field(lambda feed: feed.amount_column)
    outcome = (
        when(isnull("width"), "BAD_HEADER")
        .when(col("line") == "", "BLANK")
        .when(isnull("fields") | (size("fields") != col("width")), "MALFORMED")
        .when(date_text.isNotNull() & isnull("row_date"), "BAD_DATE")
        .when(amount_text.isNotNull() & isnull("amount"), "BAD_AMOUNT")
        .otherwise(LOADED)
    )
    is_loaded = col("outcome") == LOADED
    parsed_columns = (
        when(is_loaded, col(name)).alias(name)
        for name in ("fields", "row_date", "amount")
    )
    return (
        lookup(lines.filter(is_data_line()), column_counts, FILE_KEY)
        .withColumn("fields", split_line(col("line")))
        .withColumns(
            {"row_date": read_date(date_text), "amount": read_amount(amount_text)}
        )
        .withColumn("outcome", outcome)
        .select(*FILE_KEY, "line_no", "line", "outcome", *parsed_columns)
    )


def ingest(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load files that have not been ingested yet and return the outcome of each data line.

    The bronze, quarantine and loaded-files tables are updated atomically, which makes the load
    idempotent: redelivering a file or retrying an interrupted load creates no duplicates.
    """
    with warehouse.change() as transaction:
        if LOADED_FILES in transaction:
            lines = materialize(
                lookup(lines, transaction.read(LOADED_FILES), FILE_KEY, "left_anti")
            )
        classified = materialize(classify_lines(lines))
        is_loaded = col("outcome") == LOADED
        new_rows_by_table = {
            **{
                feed.bronze_table: _parse_feed_records(
                    classified.filter(is_loaded), feed
                )
                for feed in FEEDS
            },
            QUARANTINE: classified.filter(~is_loaded).select(
                *FILE_KEY, "line_no", col("outcome").alias("reason"), "line"
            ),
            LOADED_FILES: lines.select(*FILE_KEY).distinct(),
        }
        run_concurrently(
            warehouse.spark,
            (
                partial(transaction.append, *entry)
                for entry in new_rows_by_table.items()
            ),
        )
    return classified.drop("line")


def _get_feed_field(get_column_name: Callable[[Feed], str | None]) -> Column:
    """Return the raw field that `get_column_name` selects for the line's feed, or null if there is none."""
    indices = {
        feed.name: feed.columns.index(get_column_name(feed))
        for feed in FEEDS
        if get_column_name(feed)
    }
    index_by_feed = create_map(
        *(lit(part) for entry in indices.items() for part in entry)
    )
    return get("fields", index_by_feed[col("feed")])


def _parse_feed_records(valid_lines: DataFrame, feed: Feed) -> DataFrame:
    typed_columns = {
        feed.date_column: col("row_date"),
        feed.amount_column: col("amount"),
    }
    columns = (
        typed_columns.get(name, get("fields", index)).alias(name)
        for index, name in enumerate(feed.columns)
    )
    return valid_lines.filter(col("feed") == feed.name).select(*columns)
