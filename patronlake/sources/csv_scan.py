"""Parallel reader for CSV files of any size, with support for multiline quoted fields.

Spark cannot split a file when reading it in multiline mode, so a cheap line scan first detects the files in which a
line ends inside a quoted field. For those few files, records are reassembled from lines using a running quote count,
which requires strict RFC 4180 quoting. Files with no quotes are simply split on commas, which takes half the time of
parsing them. All other files use Spark's splittable CSV reader.
"""

from collections import Counter
from collections.abc import Set
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    equal_null,
    floor,
    format_string,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from patronlake.feeds import DATE, MONEY, TEXT
from patronlake.functions.fields import read_amount, read_date, split_line
from patronlake.functions.text import empty_as_null
from patronlake.operators.frames import create_literal_df, union_all

DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}

FILE_COLUMN = "_file"

_SPLIT_KEY_COLUMNS = (FILE_COLUMN, "block", "block_length")
_SPLITS_SCHEMA = f"{FILE_COLUMN} string, block long, block_length long, flips_before long, records_before long, records long"

_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = (
    rf'\A(?:(?:{_OPEN_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD}\z'
)


@dataclass(frozen=True)
class CsvScan:
    """Scan results for `path`: non-blank line counts, and the files with multiline records or an invalid header.

    A `plain` file contains no quotes and no data record identical to its header.
    """

    spark: SparkSession
    path: str
    schema: StructType
    lines: dict[str, int]
    with_line_breaks: frozenset[str]
    with_wrong_header: frozenset[str]
    plain: frozenset[str]

    def rows(self) -> DataFrame:
        """Read the records using the schema, adding `FILE_COLUMN`. Fail on an invalid header, field count or value."""
        if self.with_wrong_header:
            raise ValueError(
                f"{min(self.with_wrong_header)} lacks the header {','.join(self.schema.names)}."
            )
        string_schema = StructType(
            [StructField(name, TEXT) for name in self.schema.names]
        )
        dfs = [self._joined_records()] if self.with_line_breaks else []
        if self.plain:
            dfs.append(self._plain_records())
        if other_files := self.lines.keys() - self.with_line_breaks - self.plain:
            reader = self.spark.read.schema(string_schema).options(
                **DIALECT, mode="FAILFAST", recursiveFileLookup=True
            )
            dfs.append(
                self._only(other_files, reader.csv(self.path)).withColumn(
                    FILE_COLUMN, col("_metadata.file_path")
                )
            )
        df = union_all(
            dfs
            or [create_literal_df(self.spark, [], string_schema.add(FILE_COLUMN, TEXT))]
        )
        return df.withColumns(
            {
                field.name: _cast_or_raise(field)
                for field in self.schema
                if field.dataType != TEXT
            }
        )

    def count_records(self) -> Counter[str]:
        """Count records per file, including malformed ones. A first line that is not the header counts as a record."""
        record_counts = Counter(
            {
                file: count
                for file, count in self.lines.items()
                if file not in self.with_line_breaks
            }
        )
        for file, *_, split_record_count in self._splits:
            record_counts[file] += split_record_count
        record_counts.subtract(self.lines.keys() - self.with_wrong_header)
        return record_counts

    @cached_property
    def _splits(self) -> list[tuple]:
        """One `_SPLITS_SCHEMA` row per input split of the multiline files."""
        if not self.with_line_breaks:
            return []
        # A task cannot know whether its split starts inside a quoted field, so count records for both cases.
        split_stats = (
            self._quoted_lines()
            .withColumn("parity", _aggregate_preceding_in_split(F.sum("flips")) % 2)
            .groupBy(*_SPLIT_KEY_COLUMNS)
            .agg(
                F.sum("flips"),
                *(
                    count_if(col("is_filled") & (col("parity") == parity))
                    for parity in (0, 1)
                ),
            )
        )
        splits = []
        cumulative_flips = Counter()
        cumulative_records = Counter()
        for file, block_start, block_length, flips, *counts_by_parity in sorted(
            split_stats.collect()
        ):
            record_count = counts_by_parity[cumulative_flips[file] % 2]
            splits.append(
                (
                    file,
                    block_start,
                    block_length,
                    cumulative_flips[file],
                    cumulative_records[file],
                    record_count,
                )
            )
            cumulative_flips[file] += flips
            cumulative_records[file] += record_count
        return splits

    def _only(self, included: Set[str], df: DataFrame) -> DataFrame:
        """Filter a read of `path` to the `included` files, using the shorter of an IN or NOT IN list."""
        file_path = col("_metadata.file_path")
        excluded = self.lines.keys() - included
        if not excluded:
            return df
        return df.filter(
            file_path.isin(*included)
            if len(included) <= len(excluded)
            else ~file_path.isin(*excluded)
        )

    def _plain_records(self) -> DataFrame:
        lines = _add_split_metadata(
            self._only(
                self.plain, self.spark.read.text(self.path, recursiveFileLookup=True)
            )
        )
        records = lines.filter(
            _is_non_blank("line") & (col("line") != ",".join(self.schema.names))
        )
        return self._as_columns(records, split("line", ","))

    def _quoted_lines(self) -> DataFrame:
        """Read the lines of the multiline files. `flips` is 1 where an odd quote count toggles the quoting state."""
        text_df = self.spark.read.text(
            self.path, lineSep="\n", recursiveFileLookup=True
        )
        lines = self._only(self.with_line_breaks, text_df)
        quote_count = octet_length("line") - octet_length(replace("line", lit('"')))
        return _add_split_metadata(lines).withColumns(
            {"flips": quote_count % 2, "is_filled": _is_non_blank("line")}
        )

    def _joined_records(self) -> DataFrame:
        split_offsets = broadcast(
            create_literal_df(self.spark, self._splits, _SPLITS_SCHEMA)
        )
        split_mismatch_error = raise_error(
            concat(
                FILE_COLUMN,
                lit(" was split differently when it was counted. Load it again."),
            )
        )
        lines = (
            self._quoted_lines()
            .join(split_offsets, list(_SPLIT_KEY_COLUMNS), "left")
            .withColumn(
                "flipped",
                col("flips_before") + _aggregate_preceding_in_split(F.sum("flips")),
            )
            .withColumn(
                "is_past_header",
                col("records_before")
                + _aggregate_preceding_in_split(count_if("is_filled"))
                > 0,
            )
            .filter(coalesce("is_past_header", split_mismatch_error))
        )
        is_complete_record = (col("flipped") % 2 == 0) & (col("flips") == 0)
        sorted_lines = sort_array(collect_list(struct("block", "serial", "line")))[
            "line"
        ]
        fragments = lines.filter(~is_complete_record).groupBy(
            FILE_COLUMN, floor(col("flipped") / 2)
        )
        reassembled = fragments.agg(
            array_join(sorted_lines, "\n").alias("line")
        ).select(FILE_COLUMN, "line")
        records = (
            lines.filter(is_complete_record)
            .select(FILE_COLUMN, "line")
            .union(reassembled)
            .filter(_is_non_blank("line"))
        )
        return self._as_columns(records, split_line(rtrim("line", lit("\r"))))

    def _as_columns(self, records: DataFrame, split_expr: Column) -> DataFrame:
        """Split each record into the schema's columns using `split_expr`, converting empty fields to null."""
        malformed_error = raise_error(
            format_string("MALFORMED record in %s: %.200s", FILE_COLUMN, "line")
        )
        fields = when(size("fields") == len(self.schema), col("fields")).otherwise(
            malformed_error
        )
        columns = (
            empty_as_null(fields[index]).alias(name)
            for index, name in enumerate(self.schema.names)
        )
        return records.withColumn("fields", split_expr).select(*columns, FILE_COLUMN)


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> CsvScan:
    """Collect per-file metadata from the lines of a file, or of all files under a folder, without parsing fields."""
    line = col("line")
    has_quotes = col("has_quotes")
    header = ",".join(schema.names)
    is_quoted_header = (
        has_quotes
        & line.contains(schema.names[0])
        & (replace(line, lit('"')) == header)
    )
    first_split_line_id = when((col("block") == 0) & col("is_filled"), col("serial"))
    file_stats = (
        _add_split_metadata(spark.read.text(path, recursiveFileLookup=True))
        .withColumns(
            {"is_filled": _is_non_blank("line"), "has_quotes": line.contains('"')}
        )
        .withColumn("is_header", (line == header) | is_quoted_header)
        .groupBy(FILE_COLUMN)
        .agg(
            count_if("is_filled").alias("lines"),
            bool_or(has_quotes & line.rlike(_ENDS_INSIDE_QUOTES)).alias(
                "has_line_breaks"
            ),
            equal_null(
                F.min(first_split_line_id),
                F.min(when(col("is_header"), first_split_line_id)),
            ).alias("has_header"),
            (~bool_or(has_quotes) & (count_if("is_header") == 1)).alias("is_plain"),
        )
        .filter(col("lines") > 0)
        .collect()
    )
    return CsvScan(
        spark,
        path,
        schema,
        {row[FILE_COLUMN]: row.lines for row in file_stats},
        frozenset(row[FILE_COLUMN] for row in file_stats if row.has_line_breaks),
        frozenset(row[FILE_COLUMN] for row in file_stats if not row.has_header),
        frozenset(row[FILE_COLUMN] for row in file_stats if row.is_plain),
    )


def _add_split_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias(FILE_COLUMN),
        col("_metadata.file_block_start").alias("block"),
        col("_metadata.file_block_length").alias("block_length"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )


def _aggregate_preceding_in_split(agg_expr: Column) -> Column:
    window = (
        Window.partitionBy(*_SPLIT_KEY_COLUMNS)
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(agg_expr.over(window))


def _is_non_blank(column_name: str) -> Column:
    return col(column_name).contains(",") | col(column_name).rlike(r"[^\x00-\x20]")


def _cast_or_raise(field: StructField) -> Column:
    raw_value = col(field.name)
    if field.dataType == DATE:
        parsed_value = read_date(raw_value)
    elif field.dataType == MONEY:
        parsed_value = read_amount(raw_value)
    else:
        parsed_value = raw_value.try_cast(field.dataType)
    error_message = concat(lit(f"Unreadable {field.name}: "), raw_value)
    return when(
        raw_value.isNotNull(), coalesce(parsed_value, raise_error(error_message))
    )
