"""Profile the five feeds, read from the archive or from CSV files."""

from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from patronlake.feeds import FEEDS, LOAD_DATE, RELATIONSHIPS, Feed
from patronlake.functions.text import normalize_label
from patronlake.operators.frames import union_with_labels, union_all
from patronlake.profiling import measures
from patronlake.rules import DOMAINS, ON_TIME_DAYS
from patronlake.sources import Source
from patronlake.sources.archive import Archive

# Number of preceding days in the moving average that each day's volume is compared with.
BASELINE_VOLUME_DAYS = 28


def source_profile(source: Source) -> DataFrame:
    """Return the data types and the row, column, null and duplicate row counts of each feed."""
    return _profile_each_feed(lambda feed: measures.profile_columns(source.rows(feed)))


def duplicate_keys(source: Source) -> DataFrame:
    """Find duplicate ids in each feed. An id with more than one version has conflicting rows."""
    return _profile_each_feed(
        lambda feed: measures.duplicate_keys(source.rows(feed), feed.id_column)
    )


def estimate_feed_cardinality(source: Source) -> DataFrame:
    """Estimate the distinct count of every column in each feed."""
    return _profile_each_feed(
        lambda feed: measures.estimate_cardinality(source.rows(feed))
    )


def count_invalid_values(source: Source, as_of: date) -> DataFrame:
    """Count out-of-domain and non-standard labels, negative amounts and dates after `as_of`, ignoring nulls."""
    return _profile_each_feed(
        lambda feed: measures.count_invalid(
            source.rows(feed), _build_value_rules(feed, as_of)
        )
    )


def relationships(source: Source) -> DataFrame:
    """Profile referential integrity between each child feed and its parent."""
    return union_all(
        measures.profile_relationship(
            source.rows(child), source.rows(parent), parent.id_column
        ).select(
            lit(child.source_table).alias("child_table"),
            lit(parent.source_table).alias("parent_table"),
            "*",
        )
        for child, parent in RELATIONSHIPS
    )


def delivery_monitor(archive: Archive) -> DataFrame:
    """Count total, late and resent rows per feed and day, filling gaps between deliveries with zeros.

    The window functions and the date spine operate on data aggregated to one row per feed and day.
    """
    count_columns = ("row_count", "late_rows", "resent_rows")
    feed_window = Window.partitionBy("table_name").orderBy(LOAD_DATE)
    gap_end_date = coalesce(date_sub(lead(LOAD_DATE).over(feed_window), 1), LOAD_DATE)
    has_delivery = col("day") == col(LOAD_DATE)
    return (
        _profile_each_feed(
            lambda feed: summarize_daily_deliveries(archive.deliveries(feed), feed)
        )
        .withColumn("until", gap_end_date)
        .withColumn("day", explode(sequence(LOAD_DATE, "until")))
        .select(
            "table_name",
            col("day").alias(LOAD_DATE),
            *(
                when(has_delivery, col(name)).otherwise(0).alias(name)
                for name in count_columns
            ),
        )
        .withColumn(
            "usual_rows",
            avg("row_count").over(feed_window.rowsBetween(-BASELINE_VOLUME_DAYS, -1)),
        )
    )


def summarize_daily_deliveries(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Count total, late and resent rows per load date. A resent row was also delivered on an earlier day.

    Duplicates are aggregated first, so each window partition holds at most one row per day.
    """
    occurrences = col("count")
    is_late = datediff(LOAD_DATE, feed.date_column) > ON_TIME_DAYS
    is_resent = (
        row_number().over(Window.partitionBy(*feed.columns).orderBy(LOAD_DATE)) > 1
    )
    return (
        deliveries.groupBy(*feed.columns, LOAD_DATE)
        .count()
        .withColumn("is_resent", is_resent)
        .groupBy(LOAD_DATE)
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(when(is_late, occurrences).otherwise(0)).alias("late_rows"),
            F.sum(when(col("is_resent"), occurrences).otherwise(0)).alias(
                "resent_rows"
            ),
        )
    )


def _profile_each_feed(profile: Callable[[Feed], DataFrame]) -> DataFrame:
    return union_with_labels(
        "table_name", {feed.source_table: profile(feed) for feed in FEEDS}
    )


def _build_value_rules(feed: Feed, as_of: date) -> Iterator[tuple[str, str, Column]]:
    for name in feed.columns:
        if domain := DOMAINS.get(name):
            normalized_in_domain = normalize_label(col(name), domain).isin(*domain)
            yield name, "out_of_domain", ~normalized_in_domain
            yield name, "not_standard", normalized_in_domain & ~col(name).isin(*domain)
    if feed.amount_column:
        yield feed.amount_column, "negative", col(feed.amount_column) < 0
    yield feed.date_column, "future", col(feed.date_column) > as_of
