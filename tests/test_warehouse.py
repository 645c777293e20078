"""Tests for warehouse table storage and scratch space."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from patronlake.operators.frames import create_literal_df
from patronlake.session import clone_session
from patronlake.sources import warehouse as storage
from patronlake.sources.scratch import materialize, create_scratch_folder, staged
from patronlake.sources.warehouse import (
    ConcurrentChangeError,
    MissingTableError,
    Warehouse,
)
from tests.compare import assert_same_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(
        spark, rows, "key string, value int"
    ).coalesce(1)


def test_transactions_are_atomic_and_isolated_from_readers(spark, warehouse, pairs):
    original_df = warehouse.replace("a", pairs(("old", 1)))
    with pytest.raises(InterruptedError), warehouse.change() as txn:
        txn.replace("a", pairs(("lost", 2)))
        raise InterruptedError
    with warehouse.change() as txn:
        txn.append("a", pairs(("new", 3)))
        txn.replace("b", txn.read("a"))
        txn.marks["done"] = 1
        assert list(warehouse.snapshot().tables) == ["a"]
        assert_same_rows(warehouse.read("a"), [("old", 1)])

    reopened_snapshot = Warehouse(spark, warehouse.root).snapshot()
    assert reopened_snapshot.marks == {"done": 1}
    assert_same_rows(reopened_snapshot.read("b"), [("old", 1), ("new", 3)])
    assert_same_rows(original_df, [("old", 1)])
    (orphaned_folder,) = warehouse.unused_folders()
    assert_same_rows(spark.read.parquet(orphaned_folder), [("lost", 2)])


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(MissingTableError, match="no table customer_profile"):
        warehouse.read("customer_profile")


def test_snapshot_resolves_latest_version(spark, warehouse):
    for version in range(1, 20):
        with warehouse.change() as txn:
            txn.marks["number"] = version
        assert Warehouse(spark, warehouse.root).snapshot().marks["number"] == version


def test_concurrent_transactions_conflict_only_on_same_table(warehouse, pairs):
    with warehouse.change() as txn:
        txn.replace("a", pairs())
        warehouse.replace("b", pairs())
    assert set(warehouse.snapshot().tables) == {"a", "b"}
    with pytest.raises(ConcurrentChangeError), warehouse.change() as txn:
        txn.append("a", pairs(("late", 1)))
        warehouse.replace("a", pairs(("first", 2)))
    assert_same_rows(warehouse.read("a"), [("first", 2)])


@pytest.mark.parametrize("size, is_rewritten", [(2, True), (500, False)])
def test_upserts_and_deletes_match_dict_semantics(
    spark, warehouse, pairs, monkeypatch, size, is_rewritten
):
    monkeypatch.setattr(storage, "MOST_PENDING_UPSERTS", 3)
    rng, expected = random.Random(1), dict.fromkeys(
        ["a", "b", "c", None, *map(str, range(size))], -1
    )
    warehouse.replace("table", pairs(*expected.items()))
    initial_folders = warehouse.snapshot().tables["table"].folders
    for value in range(6):
        batch = [
            (key, value, rng.random() < 0.3) for key in rng.sample([*"abcde", None], 4)
        ]
        with warehouse.change() as txn:
            updates_df = create_literal_df(
                spark, batch, "key string, value int, gone boolean"
            ).coalesce(1)
            txn.upsert("table", updates_df, ["key"], delete_if="gone")
        expected |= {key: None if is_deleted else value for key, _, is_deleted in batch}
        assert_same_rows(
            warehouse.read("table"),
            [pair for pair in expected.items() if pair[1] is not None],
        )
        assert 0 < len(warehouse.snapshot().tables["table"].upserts) <= 3
    assert (
        warehouse.snapshot().tables["table"].folders != initial_folders
    ) == is_rewritten


def test_appends_compact_small_folders_without_rewriting_large_folder(
    warehouse, pairs, monkeypatch
):
    monkeypatch.setattr(storage, "MOST_FOLDERS", 4)
    rows = [(str(i), i) for i in range(5012)]
    warehouse.replace("table", pairs(*rows[12:]))
    (large_folder,) = warehouse.snapshot().tables["table"].folders
    for row in rows[:12]:
        with warehouse.change() as txn:
            txn.append("table", pairs(row))
        assert (
            large_folder in txn.tables["table"].folders
            and len(txn.tables["table"].folders) <= 4
        )
    assert_same_rows(warehouse.read("table"), rows)


def test_clustered_table_files_have_disjoint_key_ranges_after_compaction(
    spread_spark, tmp_path
):
    warehouse = Warehouse(spread_spark, str(tmp_path))
    warehouse.replace("table", spread_spark.range(1000).repartition(5), cluster_by="id")
    with warehouse.change() as txn:
        txn.upsert("table", spread_spark.range(-50, 1050, 25), ["id"])
        txn.compact("table")
    file_stats = (
        warehouse.read("table")
        .groupBy("_metadata.file_path")
        .agg(F.min("id"), F.max("id"))
        .collect()
    )
    bounds = [
        bound
        for key_range in sorted(row[1:] for row in file_stats)
        for bound in key_range
    ]
    assert len(file_stats) > 4 and bounds == sorted(bounds)


def test_append_rejects_schema_mismatch(spark, warehouse, pairs):
    warehouse.replace("table", pairs())
    with pytest.raises(ValueError, match="columns"), warehouse.change() as txn:
        txn.append("table", spark.range(1))


def test_replace_partitions_overwrites_only_specified_partitions(spark, warehouse):
    may, june, july = (date(2026, month, 1) for month in (5, 6, 7))

    def overwrite_partitions(rows, partition_dates):
        with warehouse.change() as txn:
            txn.replace_partitions(
                "table",
                create_literal_df(spark, rows, "day date, n int"),
                "day",
                partition_dates,
            )

    overwrite_partitions([(may, 1), (june, 2), (july, 3)], [may, june, july])
    overwrite_partitions([(june, 20)], [june, july])
    with pytest.raises(ValueError, match="outside"):
        overwrite_partitions([(may, 10)], [june])
    assert_same_rows(warehouse.read("table"), [(may, 1), (june, 20)])


def test_draft_is_not_visible_until_released(warehouse, pairs):
    warehouse.replace("other", pairs())
    draft = warehouse.draft("good")
    rejected_draft = warehouse.draft("bad")
    draft.replace("table", pairs(("a", 1)))
    rejected_draft.replace("unwanted", pairs())
    assert (
        "table" not in warehouse.snapshot()
        and "table" in warehouse.draft("good").snapshot()
    )
    assert warehouse.unused_folders() == []

    warehouse.release(draft)
    rejected_draft.close()
    assert set(warehouse.snapshot().tables) == {"other", "table"}
    assert not warehouse.draft("good").snapshot().tables
    assert [Path(folder).parent.name for folder in warehouse.unused_folders()] == [
        "unwanted"
    ]


def test_scratch_folder_is_created_under_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)},
        sparkContext=spark.sparkContext,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    assert Path(create_scratch_folder(session, "test")).parent == tmp_path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "test")


def test_cleanup_deletes_staged_files_and_keeps_materialized_data(spark):
    materialized_df = materialize(spark.range(3))
    other_session = clone_session(spark, {})
    with staged(other_session, materialized_df) as staged_df:
        assert staged_df.sparkSession is other_session and staged_df.count() == 3
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
    assert not staged_file.parent.exists()
    assert materialized_df.count() == 3
