"""Row numbers and running totals over groups of any size.

A window function sends an entire group to one task. These operators instead range-partition the rows
evenly, process each partition independently, and carry over the aggregates of preceding partitions.

Spark determines range boundaries by sampling, so the partitioned rows are materialized before being
read twice. These operators therefore trigger a job when called.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    equal_null,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from patronlake.operators.frames import create_literal_df, named
from patronlake.sources.scratch import materialize


@dataclass(frozen=True)
class PrecedingAggregate:
    """An aggregate over the preceding rows of a group, excluding the current row."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def preceding_sum(value: Column) -> PrecedingAggregate:
    """Sum `value` over the preceding rows; 0 if there are none."""
    return PrecedingAggregate(
        value, F.sum, lambda carry, local_sum: zeroifnull(carry) + zeroifnull(local_sum)
    )


def preceding_count() -> PrecedingAggregate:
    """Count the preceding rows."""
    return preceding_sum(lit(1))


def preceding_max(value: Column) -> PrecedingAggregate:
    """Take the maximum of `value` over the preceding rows; null if there are none."""
    return PrecedingAggregate(value, F.max, greatest)


def add_row_number(rows: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Add a consecutive, 1-based global row number ordered by `order_by`, using a single shuffle."""
    partitioned = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # Safe to collect: one row per shuffle partition, regardless of data size.
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_serial"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = create_literal_df(
        rows.sparkSession,
        [
            (partition_id, start - first_id)
            for (partition_id, first_id, _), start in zip(partition_stats, starts)
        ],
        "_slice int, _shift long",
    )
    row_number = col("_serial") + col("_shift")
    return partitioned.join(broadcast(offsets), "_slice").select(
        *rows.columns, row_number.alias(name)
    )


def add_running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    **aggregates: PrecedingAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the group's preceding rows. Null keys form one group."""
    partitioned = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_partitions = group_window.rowsBetween(Window.unboundedPreceding, -1)
    keys = ["_slice", *group_by]
    # Only a partition's first group can start in an earlier one, so this has at most one row per shuffle partition.
    carryover = (
        partitioned.groupBy(*keys)
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
        .withColumns(
            {
                name: spec.aggregate(name).over(preceding_partitions)
                for name, spec in aggregates.items()
            }
        )
        .withColumn("_continues", F.row_number().over(group_window) > 1)
        .filter("_continues")
        .select(*(col(name).alias(f"_carried_{name}") for name in (*keys, *aggregates)))
    )

    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        name: spec.combine(
            col(f"_carried_{name}"), spec.aggregate(spec.value).over(preceding_rows)
        )
        for name, spec in aggregates.items()
    }
    join_condition = [equal_null(name, f"_carried_{name}") for name in keys]
    return partitioned.join(broadcast(carryover), join_condition, "left").select(
        *rows.columns, *named(running_totals)
    )


def add_group_row_number(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered = add_running_totals(rows, group_by, order_by, **{name: preceding_count()})
    return numbered.withColumn(name, col(name) + 1)


def compute_exact_quantiles(
    rows: DataFrame, measures: Sequence[str], parts: int
) -> dict[str, list[float]]:
    """Compute the `parts - 1` exact quantile boundaries of each numeric column.

    Boundary k is the smallest value with at least k / parts of the rows at or below it. A value therefore has at
    least that fraction strictly below it if and only if it exceeds the boundary. Empty input yields no boundaries.
    """
    values = rows.select(*(col(name).cast("double") for name in measures))
    histogram = (
        values.unpivot([], list(measures), "measure", "value")
        .dropna()
        .groupBy("measure", "value")
        .count()
    )
    cumulative_counts = add_running_totals(
        histogram, ["measure"], [asc("value")], below=preceding_sum(col("count"))
    )
    # Safe to broadcast: one row per measure.
    total_counts = cumulative_counts.groupBy("measure").agg(
        F.sum("count").alias("size")
    )
    scaled_rank = col("cut_no") * col("size")
    boundaries = (
        cumulative_counts.join(broadcast(total_counts), "measure")
        .withColumn("cut_no", explode(sequence(lit(1), lit(parts - 1))))
        .filter(
            (col("below") * parts < scaled_rank)
            & (scaled_rank <= (col("below") + col("count")) * parts)
        )
        .collect()
    )
    return {
        name: sorted(row.value for row in boundaries if row.measure == name)
        for name in measures
    }
