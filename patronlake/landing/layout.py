"""Schema drift detection and column type inference for delivered files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    size,
    sort_array,
    when,
    zeroifnull,
)

from patronlake.functions.fields import read_date, split_line
from patronlake.landing.lines import (
    FILE_KEY,
    declared_columns,
    parse_headers,
    is_data_line,
)

# Values with leading zeros are identifiers, such as phone numbers, and must remain strings.
_BIGINT_PATTERN = r"\A-?(?:0|[1-9][0-9]{0,17})\z"
_DOUBLE_PATTERN = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?\z"


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each file's header with its feed's schema and report missing and extra columns."""
    line_counts = lines.groupBy(*FILE_KEY).agg(
        count_if(is_data_line()).alias("data_lines")
    )
    actual_columns = coalesce(array_compact("header"), array())
    expected_columns = declared_columns()
    missing_columns = array_except(expected_columns, actual_columns)
    return line_counts.join(parse_headers(lines), list(FILE_KEY), "left").select(
        *FILE_KEY,
        sort_array(missing_columns).alias("missing_columns"),
        sort_array(array_except(actual_columns, expected_columns)).alias(
            "extra_columns"
        ),
        (size(missing_columns) == 0).alias("passed"),
        (actual_columns == expected_columns).alias("exact_layout"),
        "data_lines",
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double, date or string) that fits all values of each column, per file.

    Lines whose field count differs from the header's are ignored. Lines are aggregated by field count
    before the join with the headers to avoid shuffling individual lines.
    """
    value = col("value")
    column_stats = (
        _explode_fields(
            lines.filter(is_data_line()).withColumn("fields", split_line(col("line"))),
            "fields",
            "value",
        )
        .filter(value.isNotNull())
        .groupBy(*FILE_KEY, "width", "index")
        .agg(
            count("*").alias("value_count"),
            when(bool_and(value.rlike(_BIGINT_PATTERN)), "bigint")
            .when(bool_and(value.rlike(_DOUBLE_PATTERN)), "double")
            .when(bool_and(read_date(value).isNotNull()), "date")
            .alias("fitting_type"),
        )
    )
    header_columns = _explode_fields(parse_headers(lines), "header", "column_name")
    return header_columns.join(
        column_stats, [*FILE_KEY, "width", "index"], "left"
    ).select(
        *FILE_KEY,
        (col("index") + 1).alias("column_position"),
        "column_name",
        zeroifnull("value_count").alias("value_count"),
        coalesce("fitting_type", lit("string")).alias("inferred_type"),
    )


def _explode_fields(
    lines: DataFrame, array_column: str, output_column: str
) -> DataFrame:
    lines_with_width = lines.withColumn("width", size(array_column))
    return lines_with_width.select(
        *FILE_KEY, "width", posexplode_outer(array_column).alias("index", output_column)
    )
