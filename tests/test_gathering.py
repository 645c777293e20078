"""Tests for distinct counts that shuffle the input rows only once."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from patronlake.operators.joins import SALT, repartition_with_salt
from patronlake.operators.tally import DistinctCountSpec
from tests.compare import assert_same_rows


def test_distinct_count_shuffles_by_key_salts_hot_keys_and_deduplicates_hot_rows(
    spread_spark, capsys
):
    # A third of the rows are duplicates with a null item, and another third share the same hot key.
    df = spread_spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 < 2, -1, id % 500) AS key",
        "if(id % 3 = 0, NULL, id) AS item",
        "id % 3 AS day",
        "if(id % 3 = 2, 'y', 'x') AS label",
    )
    salt_buckets = (
        repartition_with_salt(df, "key", "item").groupBy("key", SALT).count().collect()
    )
    assert (
        len(salt_buckets) < 540
        and max(bucket["count"] for bucket in salt_buckets) < 60_000 / 8
    )

    counts_df = DistinctCountSpec(
        "key", "item", "day", "total", "first", "last", {"xs": ("label", "x")}
    ).count(df)
    counts_df.explain()
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", re.sub(r"#\w+", "", capsys.readouterr().out)
    )
    assert shuffle_keys == ["key", f"key, {SALT}", "key, item, day, _bits"]
    item_count = count_distinct("item")
    x_count = count_distinct(when(col("label") == "x", col("item")))
    assert_same_rows(
        counts_df,
        df.groupBy("key").agg(item_count, F.min("day"), F.max("day"), x_count),
    )
