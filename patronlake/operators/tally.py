"""Exact counts of distinct items per key, in total and by label."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    col,
    getbit,
    isnotnull,
    lit,
    when,
)

from patronlake.operators.frames import named, union_all
from patronlake.operators.joins import SALT, repartition_with_salt


@dataclass(frozen=True)
class DistinctCountSpec:
    """Counts distinct `item` values and tracks the first and last date for each non-null `key`.

    `total`, `first_day` and `last_day` name output columns. `by_label` maps additional output columns
    to the label column and value that they count. An item seen with two labels counts once in the
    total and once under each.

    Rows are aggregated to one row of flags per key and item, and the flags are then counted. Unlike
    multiple `count_distinct` calls, this does not expand every row once per count. Each row is shuffled
    once, and hot keys are salted across tasks. Detecting them requires an extra scan of the ID columns.
    """

    key: str
    item: str
    day: str
    total: str
    first_day: str
    last_day: str
    by_label: Mapping[str, tuple[str, str]]

    def count(self, rows: DataFrame) -> DataFrame:
        """Return the distinct counts and the first and last date for each key."""
        return self._count_items(
            self._items(
                self._marked(rows), _in_total=lit(True), _labels=bit_or("_bits")
            )
        )

    def gains(self, batch: DataFrame, earlier: DataFrame) -> DataFrame:
        """Compute the count deltas for `batch`. `earlier` must include all prior rows with the same keys and items."""
        bitmask, is_new = col("_bits"), col("_is_new")
        combined = union_all(
            [
                batch.withColumn("_is_new", lit(True)),
                earlier.withColumn("_is_new", lit(False)),
            ]
        )
        counted_labels = bit_or(when(is_new, 0).otherwise(bitmask))
        items = self._items(
            self._marked(combined, "_is_new"),
            _in_total=bool_and(is_new),
            _labels=bit_or(bitmask) - counted_labels,
            _has_arrived=bool_or(is_new),
        )
        return self._count_items(items.filter("_has_arrived"))

    def add(self, *counts: DataFrame) -> DataFrame:
        """Merge existing counts with subsequent deltas from `gains`."""
        return self._per_key(
            union_all(counts), *map(F.sum, (self.total, *self.by_label))
        )

    def _label_bits(self) -> Column:
        """Pack up to 63 labels into a bitmask, since each separate flag column takes eight bytes in a shuffle."""
        conditions = (col(column) == value for column, value in self.by_label.values())
        return sum(
            (
                when(condition, 1 << bit).otherwise(0)
                for bit, condition in enumerate(conditions)
            ),
            lit(0),
        )

    def _marked(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        bitmask = self._label_bits().alias("_bits")
        return rows.filter(isnotnull(self.key)).select(
            self.key, self.item, *extra_columns, self.day, bitmask
        )

    def _items(self, flagged_rows: DataFrame, **aggregates: Column) -> DataFrame:
        return (
            repartition_with_salt(flagged_rows, self.key, self.item)
            .groupBy(self.key, SALT, self.item)
            .agg(
                *named(aggregates),
                F.min(self.day).alias(self.first_day),
                F.max(self.day).alias(self.last_day),
            )
        )

    def _count_items(self, items: DataFrame) -> DataFrame:
        """Count items per key according to their `_in_total` flag and `_labels` bitmask."""
        flags = [
            col("_in_total"),
            *(getbit("_labels", lit(bit)) == 1 for bit in range(len(self.by_label))),
        ]
        return self._per_key(
            items, *(F.count(when(flag, col(self.item))) for flag in flags)
        )

    def _per_key(
        self, rows: DataFrame, total_count: Column, *label_counts: Column
    ) -> DataFrame:
        return rows.groupBy(self.key).agg(
            total_count.alias(self.total),
            F.min(self.first_day).alias(self.first_day),
            F.max(self.last_day).alias(self.last_day),
            *(
                count.alias(name)
                for name, count in zip(self.by_label, label_counts, strict=True)
            ),
        )
