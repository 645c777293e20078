"""Row-level change detection between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    equal_null,
    isnull,
    struct,
    when,
)

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `change_type` and the full `old` and `new` row structs for each changed key.

    Keys must be unique in each version. Key and value comparisons are null-safe.
    """
    before = old_df.select(struct(*new_df.columns).alias("old"))
    after = new_df.select(struct(*new_df.columns).alias("new"))
    join_condition = [equal_null(f"old.{name}", f"new.{name}") for name in keys]
    return classify_changes(before.join(after, join_condition, "full"))


def classify_changes(pairs: DataFrame) -> DataFrame:
    """Drop unchanged `old`/`new` struct pairs and add a `change_type`. A null struct means the row is absent."""
    change_type = (
        when(isnull("old"), INSERT).when(isnull("new"), DELETE).otherwise(UPDATE)
    )
    return pairs.filter(~equal_null("old", "new")).select(
        change_type.alias("change_type"), "old", "new"
    )


def to_change_log(changes: DataFrame) -> DataFrame:
    """Flatten each change to its type and the new row's columns, or the old row's for a delete."""
    return changes.withColumn("row", coalesce("new", "old")).select(
        "change_type", "row.*"
    )


def changed_columns(columns: Sequence[str]) -> Column:
    """Return a sorted array of the column names changed by a `diff_rows` update; empty for inserts and deletes."""
    is_update = col("change_type") == UPDATE
    changed_names = (
        when(is_update & ~equal_null(f"old.{n}", f"new.{n}"), n)
        for n in sorted(columns)
    )
    return array_compact(array(*changed_names))
