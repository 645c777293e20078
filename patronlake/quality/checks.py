"""Data-quality check definitions and a runner that batches them into a few concurrent Spark queries.

A check sums row or key counts into a violation count. A row whose predicate evaluates to null is
not a violation, unless the check documents otherwise.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, try_divide, when

from patronlake.functions.text import lower
from patronlake.operators.frames import create_literal_df
from patronlake.session import run_concurrently
from patronlake.tables import get_layer

# Limits the number of distinct condition bitmasks that one scan can produce.
_CONDITIONS_PER_SCAN = 12


@dataclass(frozen=True, eq=False)
class Rows:
    """A count of the table's rows that match `where`, a predicate on `columns`, multiplied by `weight`."""

    table: str
    columns: Sequence[str] = ()
    where: Column | None = None
    weight: int = 1


@dataclass(frozen=True)
class KeyViolationCount:
    """A count of rows whose key is missing from `parent`, or of duplicate keys if no parent is given."""

    table: str
    key: str
    parent: str | None = None


@dataclass(frozen=True)
class Check:
    """A named data-quality rule for a table.

    The violation count is the sum of `start`, `counts` and the number of missing `required` columns.
    A negative total passes, unless the check is `two_sided`.
    """

    table: str
    name: str
    counts: Sequence[Rows | KeyViolationCount] = ()
    required: Sequence[str] = ()
    start: int = 0
    two_sided: bool = False

    @property
    def tables(self) -> set[str]:
        """The names of all tables that the check depends on."""
        parents = (
            count.parent
            for count in self.counts
            if isinstance(count, KeyViolationCount) and count.parent
        )
        return {self.table, *(count.table for count in self.counts), *parents}


def not_empty(table: str, name: str = "not_empty") -> Check:
    """Build a check that reports one violation if the table is missing or empty."""
    return Check(table, name, [Rows(table, weight=-1)], start=1)


def same_row_count(table: str, name: str, other_table: str) -> Check:
    """Build a check that reports the absolute difference between two tables' row counts."""
    return Check(
        table, name, [Rows(table), Rows(other_table, weight=-1)], two_sided=True
    )


def no_more_rows_than(table: str, name: str, other_table: str) -> Check:
    """Build a check that counts rows in excess of the row count of `other_table`."""
    return Check(table, name, [Rows(table), Rows(other_table, weight=-1)])


def required_columns(
    table: str, columns: Sequence[str], name: str = "required_columns"
) -> Check:
    """Build a check that counts missing required columns. Extra columns are allowed."""
    return Check(table, name, required=columns)


def unique(table: str, key: str, name: str = "unique_id") -> Check:
    """Build a check that counts duplicate keys, treating all nulls as one key."""
    return Check(table, name, [KeyViolationCount(table, key)])


def foreign_key(table: str, name: str, key: str, parent: str) -> Check:
    """Build a check that counts rows whose key is null or missing from the parent's column of the same name."""
    return Check(table, name, [KeyViolationCount(table, key, parent)])


def no_rows_where(
    table: str, name: str, columns: Sequence[str], is_invalid: Column
) -> Check:
    """Build a check that counts rows matching `is_invalid`, a predicate on `columns`."""
    return Check(table, name, [Rows(table, columns, is_invalid)])


def not_null(table: str, name: str, column: str) -> Check:
    """Build a check that counts rows where the column is null."""
    return no_rows_where(table, name, [column], isnull(column))


def lowercase(table: str, name: str, column: str) -> Check:
    """Build a check that counts rows where the column is not lowercase."""
    return no_rows_where(table, name, [column], col(column) != lower(column))


def accepted_values(
    table: str,
    name: str,
    column: str,
    values: Sequence[str],
    *,
    allow_null: bool = True,
) -> Check:
    """Build a check that counts rows where the column is not one of `values`."""
    is_invalid = ~col(column).isin(*values)
    return no_rows_where(
        table, name, [column], is_invalid if allow_null else is_invalid | isnull(column)
    )


def forbidden_value(table: str, name: str, column: str, value: str) -> Check:
    """Build a check that counts rows where the column equals `value` exactly."""
    return no_rows_where(table, name, [column], col(column) == value)


def non_negative(table: str, name: str, columns: Sequence[str]) -> Check:
    """Build a check that counts rows where any of the columns is negative."""
    return no_rows_where(
        table, name, columns, reduce(or_, (col(column) < 0 for column in columns))
    )


def ratio(
    table: str,
    name: str,
    column: str,
    numerator: str,
    denominator: str,
    tolerance: float,
) -> Check:
    """Build a check that counts rows where `column` differs from the quotient by more than `tolerance`.

    Only rows with a positive denominator are checked.
    """
    error = F.abs(col(column) - try_divide(numerator, denominator))
    is_invalid = (col(denominator) > 0) & (error > tolerance)
    return no_rows_where(table, name, [column, numerator, denominator], is_invalid)


def parts_sum(table: str, name: str, total: str, parts: Sequence[str]) -> Check:
    """Build a check that counts rows where `total` differs from the sum of the `parts` columns."""
    return no_rows_where(
        table, name, [total, *parts], col(total) != sum(map(col, parts))
    )


def ordered_dates(table: str, name: str, start_column: str, end_column: str) -> Check:
    """Build a check that counts rows where the start date is after the end date."""
    return no_rows_where(
        table, name, [start_column, end_column], col(start_column) > col(end_column)
    )


def implication(
    table: str, name: str, columns: Sequence[str], given: Column, then: Column
) -> Check:
    """Build a check that counts rows where `given` is true and `then` is false."""
    return no_rows_where(table, name, columns, given & ~then)


def run_checks(
    spark: SparkSession,
    checks: Sequence[Check],
    tables: Mapping[str, DataFrame],
    sizes: Mapping[str, Callable[[], int]] | None = None,
) -> DataFrame:
    """Run the checks and return one row for each: layer, table_name, check_name, violations and passed.

    `sizes` provides row count functions for additional tables that only need a row count. The row
    predicates of all tables share one aggregation, and all checks on a key share one shuffle, with no join.
    A check that depends on a missing table or column fails, and the others still run.
    """

    def has_columns(table: str, columns: Sequence[str]) -> bool:
        return table in tables and set(columns) <= set(tables[table].columns)

    def has_key(count: KeyViolationCount) -> bool:
        return has_columns(count.table, [count.key]) and has_columns(
            count.parent or count.table, [count.key]
        )

    row_counts = defaultdict(list)
    key_counts = defaultdict(list)
    size_counts = defaultdict(list)
    incomplete_checks = set()
    for check_idx, check in enumerate(checks):
        for count in check.counts:
            if isinstance(count, KeyViolationCount) and has_key(count):
                key_counts[count.key].append((check_idx, count))
            elif isinstance(count, Rows) and has_columns(count.table, count.columns):
                row_counts[count.table].append((check_idx, count))
            elif (
                isinstance(count, Rows)
                and count.where is None
                and count.table in (sizes or ())
            ):
                size_counts[count.table].append((check_idx, count))
            else:
                incomplete_checks.add(check_idx)

    jobs = [
        *(
            partial(_evaluate_size_counts, counts, sizes[table])
            for table, counts in size_counts.items()
        ),
        *(
            partial(_evaluate_key_counts, key, counts, tables)
            for key, counts in key_counts.items()
        ),
        partial(_evaluate_row_counts, row_counts, tables),
    ]
    totals = Counter()
    for subtotals in run_concurrently(spark, jobs):
        for check_idx, subtotal in subtotals:
            totals[check_idx] += subtotal

    def build_result_row(check_idx: int, check: Check) -> tuple:
        total = (
            check.start
            + totals[check_idx]
            + sum(not has_columns(check.table, [column]) for column in check.required)
        )
        violations = max(
            abs(total) if check.two_sided else total,
            int(check_idx in incomplete_checks),
        )
        return (
            get_layer(check.table),
            check.table,
            check.name,
            violations,
            violations == 0,
        )

    schema = "layer string, table_name string, check_name string, violations long, passed boolean"
    return create_literal_df(
        spark,
        [build_result_row(*indexed_check) for indexed_check in enumerate(checks)],
        schema,
    )


def _evaluate_size_counts(
    counts: Sequence[tuple[int, Rows]], size: Callable[[], int]
) -> list[tuple[int, int]]:
    row_count = size()
    return [(check_idx, row_count * count.weight) for check_idx, count in counts]


def _evaluate_row_counts(
    counts: Mapping[str, list[tuple[int, Rows]]], tables: Mapping[str, DataFrame]
) -> list[tuple[int, int]]:
    """Count each table's rows, grouped by a bitmask of the conditions that they match."""
    scans = [
        (table, batch)
        for table, table_counts in counts.items()
        for batch in batched(table_counts, _CONDITIONS_PER_SCAN)
    ]
    if not scans:
        return []

    def build_bitmasks(scan_idx: int) -> DataFrame:
        table, batch = scans[scan_idx]
        conditions = (
            (bit, count.where)
            for bit, (_, count) in enumerate(batch)
            if count.where is not None
        )
        bits = (when(condition, 1 << bit).otherwise(0) for bit, condition in conditions)
        return tables[table].select(
            sum(bits, lit(scan_idx << _CONDITIONS_PER_SCAN)).alias("mark")
        )

    bitmask_counts = (
        reduce(
            lambda left, right: left.union(right),
            map(build_bitmasks, range(len(scans))),
        )
        .groupBy("mark")
        .count()
    )
    return [
        (check_idx, row_count * count.weight)
        for bitmask, row_count in bitmask_counts.collect()
        for bit, (check_idx, count) in enumerate(
            scans[bitmask >> _CONDITIONS_PER_SCAN][1]
        )
        if count.where is None or bitmask >> bit & 1
    ]


def _evaluate_key_counts(
    key: str,
    counts: Sequence[tuple[int, KeyViolationCount]],
    tables: Mapping[str, DataFrame],
) -> list[tuple[int, int]]:
    """Count rows per key value in each table, then evaluate all checks on the key from those counts."""
    table_names = sorted(
        {table for _, count in counts for table in (count.table, count.parent) if table}
    )

    def build_violation_expr(count: KeyViolationCount) -> str:
        count_column = f"rows_{table_names.index(count.table)}"
        if count.parent is None:
            return f"count_if({count_column} > 1)"
        return f"zeroifnull(sum({count_column}) FILTER (WHERE key IS NULL OR rows_{table_names.index(count.parent)} = 0))"

    key_dfs = (
        tables[name].selectExpr(f"string(`{key}`) AS key", f"{table_idx} AS place")
        for table_idx, name in enumerate(table_names)
    )
    (violation_counts,) = (
        reduce(lambda left, right: left.union(right), key_dfs)
        .groupBy("key")
        .agg(
            *(
                expr(f"count_if(place = {table_idx}) AS rows_{table_idx}")
                for table_idx in range(len(table_names))
            )
        )
        .selectExpr(*(build_violation_expr(count) for _, count in counts))
        .collect()
    )
    return [
        (check_idx, total)
        for (check_idx, _), total in zip(counts, violation_counts, strict=True)
    ]
