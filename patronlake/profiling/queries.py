"""Predefined profiling queries over the raw feeds archived in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronlake.feeds import WEB_EVENTS
from patronlake.period import REPORT_DATE
from patronlake.profiling import feeds, measures
from patronlake.sources.archive import Archive


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's row, column and duplicate row counts, with the type and null count of each column."""
    return feeds.source_profile(Archive(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in each feed and report whether their rows conflict."""
    return feeds.duplicate_keys(Archive(spark, data_dir))


def profile_invalid_values(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count out-of-domain and non-standard labels, negative amounts and future dates."""
    return feeds.count_invalid_values(Archive(spark, data_dir), as_of)


def profile_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches, orphans, childless parents and maximum fan-out for each feed relationship."""
    return feeds.relationships(Archive(spark, data_dir))


def delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's daily volume against its baseline, with late and resent row counts."""
    return feeds.delivery_monitor(Archive(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw column without shuffling its values."""
    return feeds.estimate_feed_cardinality(Archive(spark, data_dir))


def heavy_hitter_customers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the shared or automated accounts that produce at least `min_share` of the web events."""
    return measures.find_heavy_hitters(
        Archive(spark, data_dir).rows(WEB_EVENTS), "customer_id", min_share
    )
