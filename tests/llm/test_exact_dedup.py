"""Tests for exact deduplication against Python and SQL reference implementations."""

from collections import defaultdict

import pytest

from patronlake.llm import exact_dedup, queries
from patronlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from patronlake.sql_text import render_statement
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    prose,
    with_clashing_columns,
)

LONG_TEXT = prose(1, 300_000)


@pytest.mark.parametrize("prefix_chars", [0, 256])
def test_duplicate_groups_match_grouping_by_full_text(session, prefix_chars):
    same_prefix = [
        LONG_TEXT + "a",
        LONG_TEXT + "b",
        LONG_TEXT.upper() + "A",
        LONG_TEXT + "é",
        LONG_TEXT.upper() + "é",
        LONG_TEXT + "É",
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *same_prefix,
                *["copied a lot"] * 3000,
                *(prose(i, 9) for i in range(50)),
            ],
            -5,
        )
    )
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowercase_ascii(text)].append(doc_id)
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    ]
    assert_same_rows(
        find_exact_duplicates(
            with_clashing_columns(documents(session, rows)), prefix_chars
        ),
        expected,
    )


def test_hashes_full_text_only_on_length_and_prefix_match_without_python_udfs(
    session, monkeypatch
):
    materialized_dfs = []
    materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    result_df = find_exact_duplicates(
        documents(session, enumerate(["ab1", "AB2", "cd1", "ab12"])), prefix_chars=2
    )
    assert {row.doc_id for row in materialized_dfs[-1].dropna().collect()} == {0, 1}
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*materialized_dfs, result_df]
    )
    assert "Python" not in plans and "Arrow" not in plans


def test_keeps_one_row_per_group_and_preserves_columns(session):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (3, "b"),
        (3, "b"),
        (4, None),
        (5, ""),
        (None, "c"),
        (6, "d"),
        (None, "d"),
    ]
    docs = with_clashing_columns(documents(session, rows))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df, docs.filter("doc_id IN (2, 3, 5, 6)").distinct())
    assert_same_rows(
        find_exact_duplicates(docs).filter("doc_id = 2"), [(2, 2, 3, True)] * 2
    )


def test_empty_input_returns_no_rows(session):
    assert drop_exact_duplicates(documents(session, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, medium_dir),
        medium_dir,
        render_statement("exact_dedup"),
    )
