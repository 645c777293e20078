"""Tests that compare the generic operators with brute-force results on multi-partition data."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, row_number, when, zeroifnull

from patronlake.operators import joins, ordering
from patronlake.operators.changes import to_change_log, changed_columns, diff_rows
from patronlake.operators.dedup import deduplicate_by_key, flag_best
from patronlake.operators.frames import create_literal_df
from patronlake.operators.pivot import unpivot_counts, pivot_distinct
from patronlake.operators.tally import DistinctCountSpec
from patronlake.session import clone_session
from tests.compare import assert_same_rows


def day(offset: int | None) -> date | None:
    return None if offset is None else date(2026, 1, 1) + timedelta(days=offset)


def generate_random_rows(seed: int, num_rows: int, *value_pools) -> list[tuple]:
    rng = random.Random(seed)
    return [tuple(rng.choice(pool) for pool in value_pools) for _ in range(num_rows)]


def nulls_last_key(values) -> list[tuple]:
    return [(value is None, value) for value in values]


@pytest.fixture(scope="module")
def skewed(spread_spark):
    """Return 60,000 skewed rows: a third are duplicates of one row and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id") % 500)
    value = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spread_spark.range(0, 60_000, 1, 16).select(
        key.cast("int").alias("key"), value.alias("value")
    )


def test_deduplication_is_independent_of_partitioning(spread_spark):
    rows = generate_random_rows(
        1, 200, [*"abcdefgh", None], [1, 2, None], ["é", "z", "Z", "", None]
    )
    ranked = sorted(
        rows, key=lambda row: nulls_last_key([row[1] and -row[1], row[2]]), reverse=True
    )
    expected = {row[0]: row for row in ranked}.values()
    for num_partitions in (1, 7):
        df = create_literal_df(
            spread_spark, rows, "key string, score int, text string"
        ).repartition(num_partitions)
        deduplicated_df = deduplicate_by_key(df, ["key"], -col("score"))
        assert_same_rows(deduplicated_df, expected)
        flagged_rows = flag_best(df, ["key"], -col("score"), flag="best").collect()
        assert_same_rows([row[:3] for row in flagged_rows], rows)
        assert_same_rows([row[:3] for row in flagged_rows if row.best], expected)
    assert_same_rows(
        deduplicate_by_key(deduplicated_df, ["key"], -col("score")), expected
    )


def test_incremental_distinct_count_matches_full_count(spread_spark):
    spec = DistinctCountSpec(
        "key",
        "item",
        "day",
        "total",
        "first",
        "last",
        {"xs": ("label", "x"), "ys": ("label", "y")},
    )
    rows = generate_random_rows(
        2,
        120,
        ["a", "b", None],
        [*range(25), None],
        [day(1), day(5), day(9), None],
        [*"xyz", None],
        [0, 1],
    )
    df = create_literal_df(
        spread_spark, rows, "key string, item int, day date, label string, batch int"
    )

    def build_expected_row(key):
        key_rows = [row for row in rows if row[0] == key]
        counted_labels = ([*"xyz", None], ["x"], ["y"])
        total, x_count, y_count = (
            len({row[1] for row in key_rows if row[3] in labels} - {None})
            for labels in counted_labels
        )
        return key, total, day(1), day(9), x_count, y_count

    assert_same_rows(spec.count(df), map(build_expected_row, "ab"))
    first_df = df.filter("batch = 0")
    second_df = df.filter("batch = 1")
    increments_df = spec.gains(
        second_df, earlier=joins.semi_join(first_df, second_df, ["key", "item"])
    )
    assert_same_rows(
        spec.add(spec.count(first_df), increments_df), map(build_expected_row, "ab")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spread_spark, skewed, how):
    lookup_df = spread_spark.range(5, 300).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    salted_df = joins.lookup(skewed, lookup_df, ["key"], how)
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert salted_df.dtypes == unsalted_df.dtypes
    checksum_exprs = (count("*"), F.sum(F.hash(*unsalted_df.columns)))
    assert (
        salted_df.agg(*checksum_exprs).first()
        == unsalted_df.agg(*checksum_exprs).first()
    )


def test_salting_splits_hot_keys_with_identical_rows(spread_spark, skewed):
    facts_df, lookup_df, join_keys = joins.salt_hot_keys(
        skewed, spread_spark.range(500).toDF("key"), ["key"]
    )
    assert (
        facts_df.groupBy(*join_keys).count().agg(F.max("count")).first()[0] < 60_000 / 8
    )
    assert 500 < lookup_df.count() < 540
    first_run, second_run = (
        facts_df.agg(F.sum(F.hash(*facts_df.columns))).first() for _ in range(2)
    )
    assert (
        first_run == second_run
    ), "a task that runs again must salt its rows as it did before"


def test_lookup_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="full"):
        joins.lookup(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize(
    "forward, within_days", [(False, None), (False, 3), (True, None), (True, 0)]
)
def test_as_of_join_finds_the_nearest_date(spread_spark, forward, within_days):
    left_rows = generate_random_rows(
        3, 6000, [1, 1, 1, 2, 3, 4, None], [*range(40), None]
    )
    right_rows = set(
        generate_random_rows(4, 30, [1, 2, 3, None], [*range(5, 35), None])
    )

    def find_nearest(key, offset):
        is_joinable = key is not None and offset is not None
        gaps = [
            (d - offset if forward else offset - d, d)
            for k, d in right_rows
            if is_joinable and k == key and d is not None
        ]
        tolerance = 99 if within_days is None else within_days
        return min(
            (pair for pair in gaps if 0 <= pair[0] <= tolerance), default=(None, None)
        )[1]

    joined_df = joins.as_of_join(
        create_literal_df(
            spread_spark,
            [(key, day(offset)) for key, offset in left_rows],
            "key int, asked date",
        ),
        create_literal_df(
            spread_spark,
            [(k, day(d), d) for k, d in right_rows],
            "key int, found date, number int",
        ),
        ["key"],
        "asked",
        "found",
        forward=forward,
        within_days=within_days,
    )
    assert_same_rows(
        joined_df,
        [
            (k, day(d), day(find_nearest(k, d)), find_nearest(k, d))
            for k, d in left_rows
        ],
    )


def test_row_numbers_follow_global_order_across_partitions(spread_spark):
    rows = [
        (row_id, *row)
        for row_id, row in enumerate(
            generate_random_rows(5, 500, [0, 0, 0, 1, 2, None])
        )
    ]
    df = create_literal_df(spread_spark, rows, "id int, spend int")
    order_by = [desc("spend"), asc("id")]
    expected_df = df.withColumn("place", row_number().over(Window.orderBy(*order_by)))
    assert_same_rows(ordering.add_row_number(df, order_by, "place"), expected_df)


def test_running_totals_handle_large_group_spanning_partitions(spread_spark):
    rows = [
        (row_id, *row)
        for row_id, row in enumerate(
            generate_random_rows(
                6, 500, [*"hhhhhhabz", None, None], [*range(-5, 50), None]
            )
        )
    ]
    df = create_literal_df(spread_spark, rows, "id int, owner string, amount int")
    window = (
        Window.partitionBy("owner")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = ordering.add_running_totals(
        df,
        ["owner"],
        [asc("id")],
        count=ordering.preceding_count(),
        total=ordering.preceding_sum(col("amount")),
        largest=ordering.preceding_max(col("amount")),
    )
    totals = (
        count("*").over(window),
        zeroifnull(F.sum("amount").over(window)),
        F.max("amount").over(window),
    )
    assert_same_rows(result_df, df.select("*", *totals))


@pytest.mark.parametrize(
    "values", [[3], [1, 2], [0] * 70 + list(range(33)), list(range(100))]
)
def test_exact_quantiles_bucket_values_by_rank(spread_spark, values):
    quantiles = ordering.compute_exact_quantiles(
        create_literal_df(spread_spark, zip(values), "x int"), ["x"], 5
    )["x"]
    for value in values:
        assert sum(value > quantile for quantile in quantiles) == 5 * sum(
            other < value for other in values
        ) // len(values)


def test_diff_is_null_safe_for_keys_and_values(spark):
    schema = "key string, b int, a int"
    old_df = create_literal_df(
        spark, [("same", None, 1), (None, 1, None), ("gone", 1, 1)], schema
    )
    new_df = create_literal_df(
        spark, [("same", None, 1), (None, None, 1), ("born", None, None)], schema
    )
    changes_df = diff_rows(old_df, new_df, ["key"])
    assert_same_rows(
        to_change_log(changes_df),
        [
            ("UPDATE", None, None, 1),
            ("DELETE", "gone", 1, 1),
            ("INSERT", "born", None, None),
        ],
    )
    assert_same_rows(
        changes_df.select(changed_columns(new_df.columns)),
        [(["a", "b"],), ([],), ([],)],
    )


def test_pivot_avoids_column_name_collisions(spark):
    values = ["WEB", "web", "W.E`B", "W E B", "", "x" * 500]
    rows = [("k", item_id, value, "WEB") for item_id, value in enumerate(values)] + [
        ("quiet", 1, None, None)
    ]
    df = create_literal_df(
        spark, rows * 2, "key string, item int, kind string, channel string"
    )
    pivoted_df, column_mapping = pivot_distinct(df, "key", "item", ["kind", "channel"])
    assert max(Counter(name.lower() for name in pivoted_df.columns).values()) == 1
    counts = [("kind", value, 1) for value in values] + [
        ("channel", "WEB", len(values))
    ]
    expected = [("k", *cell) for cell in counts] + [
        ("quiet", *cell[:2], 0) for cell in counts
    ]
    assert_same_rows(unpivot_counts(pivoted_df, column_mapping, "n"), expected)


def test_pivot_raises_when_max_values_is_exceeded(spark):
    session = clone_session(spark, {"spark.sql.pivotMaxValues": "2"})
    df = session.range(3).selectExpr("1 AS key", "id AS item", "string(id) AS kind")
    with pytest.raises(ValueError, match="more than 2 values"):
        pivot_distinct(df, "key", "item", ["kind"])


def test_count_increments_ignore_existing_rows_for_other_keys_and_items(spark):
    spec = DistinctCountSpec(
        "key", "item", "day", "total", "first", "last", {"xs": ("label", "x")}
    )
    schema = "key string, item int, day date, label string"
    existing_df = create_literal_df(
        spark,
        [("a", 1, day(5), "y"), ("a", 2, day(1), "x"), ("b", 3, day(1), "x")],
        schema,
    )
    new_df = create_literal_df(
        spark, [("a", 1, day(5), "x"), ("a", 3, day(6), "x")], schema
    )
    assert_same_rows(spec.gains(new_df, existing_df), [("a", 1, day(5), day(6), 2)])


def test_pivot_shuffles_before_explode_and_handles_high_cardinality(
    spread_spark, capsys
):
    rows = generate_random_rows(
        7,
        900,
        [*"abc"],
        [*range(40), None],
        [*map(str, range(70)), None],
        [*"xy", None],
    )
    df = create_literal_df(
        spread_spark, rows, "key string, item int, kind string, channel string"
    )
    pivoted_df, column_mapping = pivot_distinct(df, "key", "item", ["kind", "channel"])
    pivoted_df.explain()
    assert (
        "Exchange hashpartitioning" in capsys.readouterr().out.partition("Generate")[2]
    )
    expected = [
        (
            key,
            column,
            value,
            len(
                {row[1] for row in rows if (row[0], row[index]) == (key, value)}
                - {None}
            ),
        )
        for key in "abc"
        for index, column in ((2, "kind"), (3, "channel"))
        for value in {row[index] for row in rows} - {None}
    ]
    assert_same_rows(unpivot_counts(pivoted_df, column_mapping, "n"), expected)
