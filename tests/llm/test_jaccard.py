"""Tests for the n-gram Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlake.llm import probes, queries
from patronlake.llm.jaccard import drop_near_duplicates, find_jaccard_components
from patronlake.llm.shingles import count_overlaps, compute_shingle_sets
from patronlake.sql_text import render_statement
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    prose,
    with_clashing_columns,
    split_words,
)


def make_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(lowercase_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_by_brute_force(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    shingle_sets = [make_shingles(text, width) for _, text in rows]

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    adjacency = [
        [j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)]
        for i, a in enumerate(shingle_sets)
    ]
    labels, prev_labels = [doc_id for doc_id, _ in rows], None
    while labels != prev_labels:
        labels, prev_labels = [
            min(labels[j] for j in (i, *neighbors))
            for i, neighbors in enumerate(adjacency)
        ], labels
    return [
        (row[0], len(shingles), label, len(neighbors))
        for row, shingles, label, neighbors in zip(
            rows, shingle_sets, labels, adjacency
        )
    ]


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)

    def replace_random_words(text: str, num_edits: int) -> str:
        words = text.split()
        for position in rng.sample(range(len(words)), num_edits):
            words[position] = f"new{rng.randrange(9)}"
        return " ".join(words)

    base_words = prose(2, 400).split()
    boilerplate = prose(3, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(base_words[start : start + 60]) for start in range(0, 320, 7)),
        *(replace_random_words(prose(4, 80), rng.randrange(4)) for _ in range(150)),
        *(f"{boilerplate} {prose(seed, rng.randrange(25))}" for seed in range(10, 110)),
        *(prose(seed, rng.randrange(1, 12), vocabulary=2) for seed in range(120)),
        *(prose(5, num_words) for num_words in (78, 79, 104)),
        *[prose(6, 30)] * 200,
        prose(7, 100_000),
        prose(7, 80_000).upper(),
    ]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    return rows + rows[20:30]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.none() | st.text("aAb é\n\xa0", max_size=40), max_size=30),
    st.integers(1, 5),
)
def test_overlap_counts_match_set_intersections(texts, width):
    hashes, sizes = compute_shingle_sets(
        pa.array(["sliced off", *texts], pa.string())[1:], width
    )
    shingle_sets = [make_shingles(text, width) for text in texts]
    left_mask = np.arange(len(texts)) % 3 > 0
    assert sizes.tolist() == list(map(len, shingle_sets))
    expected = [
        [len(a & b) for b in shingle_sets]
        for a, is_left in zip(shingle_sets, left_mask)
        if is_left
    ]
    assert (
        count_overlaps(hashes, sizes, left_mask, np.ones(len(texts), bool)).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "width, percent, block_rows, sampled",
    [(5, 75, 1024, 2048), (5, 75, 16, 1), (2, 40, 64, 100)],
    ids=["standard", "many blocks and no common n-grams", "short shingles"],
)
def test_components_and_degrees_match_brute_force(
    session, monkeypatch, width, percent, block_rows, sampled
):
    monkeypatch.setattr(probes, "_SAMPLED_DOCUMENTS", sampled)
    rows = make_edge_case_corpus()
    docs = with_clashing_columns(documents(session, [*rows, (None, prose(6, 30))]))
    assert_same_rows(
        find_jaccard_components(docs, width, percent, block_rows),
        cluster_by_brute_force(rows, width, percent),
    )


def test_dedup_uses_inclusive_threshold_and_keeps_min_doc_id(session):
    rows = [
        (3, prose(5, 104)),
        (2, prose(5, 79)),
        (1, prose(8, 78)),
        (4, prose(8, 104)),
        (5, ""),
        (6, None),
        (7, ""),
    ]
    docs = with_clashing_columns(documents(session, rows))
    assert_same_rows(drop_near_duplicates(docs), docs.filter("doc_id != 3"))


def test_empty_input_returns_no_rows(session):
    assert find_jaccard_components(documents(session, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.ngram_jaccard_join(spark, medium_dir),
        medium_dir,
        render_statement("ngram_jaccard_join"),
    )
