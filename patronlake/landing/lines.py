"""Read delivered files as numbered lines and separate headers from data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    create_map,
    element_at,
    lit,
    monotonically_increasing_id,
    replace,
    split,
    url_decode,
)

from patronlake.feeds import FEEDS
from patronlake.functions.fields import split_line
from patronlake.operators.ordering import add_group_row_number

FILE_KEY = ("feed", "file_name")


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files at `<folder>/<feed>/<file name>` as numbered lines. Large files are split across tasks."""
    # Escape literal plus signs in the path, which URL decoding would otherwise turn into spaces.
    path_parts = split(
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))), "/"
    )
    lines = spark.read.text(f"{folder}/*/*").select(
        element_at(path_parts, -2).alias("feed"),
        element_at(path_parts, -1).alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )
    numbered_lines = add_group_row_number(
        lines, FILE_KEY, [asc("block"), asc("serial")], "line_no"
    )
    return numbered_lines.select(*FILE_KEY, "line_no", "line")


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header into fields, skipping files whose header is empty or malformed."""
    first_lines = lines.filter((col("line_no") == 1) & (col("line") != ""))
    return first_lines.select(
        *FILE_KEY, split_line(col("line")).alias("header")
    ).dropna()


def is_data_line() -> Column:
    """Return a predicate that matches every line except the header."""
    return col("line_no") != 1


def declared_columns() -> Column:
    """Return the ordered column names of the line's feed, or an empty array for an unknown feed."""
    columns_by_feed = create_map(
        *(lit(part) for feed in FEEDS for part in (feed.name, feed.columns))
    )
    return coalesce(columns_by_feed[col("feed")], array())
