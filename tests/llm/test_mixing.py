"""Tests for source mixing against reference budgets computed with exact rational arithmetic."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import desc, lit, xxhash64

from patronlake.llm import queries, selection
from patronlake.llm.mixing import MixConfig, mix_documents, plan_mix
from patronlake.llm.queries import STANDARD_MIX
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table,
    with_clashing_columns,
    split_words,
)

SOURCES = (
    "hot",
    "hot",
    "hot",
    "Z",
    "a",
    "é",
    "\N{SLIGHTLY SMILING FACE}",
    "￮",
    "",
    None,
)
TEXTS = (*EDGE_CASE_TEXTS, prose(0, 50_000), *(prose(i, i % 40) for i in range(400)))
ROWS = [*zip(range(1000), TEXTS, cycle(SOURCES)), (2000, None, "wordless")]


def compute_source_budgets(rows: list[tuple]) -> dict[str | None, Fraction]:
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(word_counts, key=lambda source: (source is None, source or "")),
            cycle((3, 1, 2)),
        )
    )
    targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * word_counts.total() - sum(targets.values())
        quotas = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source, quota in quotas.items()
                if quota > 2 * word_counts[source]
            ]
        ):
            return targets | quotas
        for source in capped_sources:
            targets[source] = 2 * word_counts[source]
            del weights[source]


def assert_meets_budgets(plan: list, rows: list[tuple]) -> None:
    targets = compute_source_budgets(rows)
    planned_word_counts = Counter()
    assert_same_rows(
        [(row.doc_id, row.size) for row in plan],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    for row in plan:
        assert (
            row.target == pytest.approx(float(targets[row.source]))
            and 0 <= row.taken <= 2 * row.size
        )
        planned_word_counts[row.source] += row.taken
    assert all(
        abs(planned_word_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_plan_fills_each_source_budget_in_hash_order(session):
    rows = [*ROWS, *ROWS[100:110], (None, "no id", "a")]
    plan_df = plan_mix(with_clashing_columns(documents(session, rows)), STANDARD_MIX)
    plan = plan_df.orderBy(
        xxhash64(lit(STANDARD_MIX.seed), "doc_id"), desc("taken")
    ).collect()
    assert_meets_budgets(plan, rows)
    for source in SOURCES:
        epochs = [
            row.taken / row.size for row in plan if row.source == source and row.size
        ]
        assert (
            epochs == sorted(epochs, reverse=True)
            and sum(not num_epochs.is_integer() for num_epochs in epochs) <= 1
        )
    assert_same_rows(
        plan_mix(documents(session, rows[::-1], partitions=1), STANDARD_MIX), plan
    )


def test_named_weights_and_budget_exceeding_source_caps(session):
    docs = documents(
        session,
        [(1, "a b c d", "books"), (2, "e f g h", None), (3, "i j k l", "unnamed")],
    )
    assert_same_rows(
        plan_mix(docs, MixConfig({"books": 5, None: 1}, 1, 3))["doc_id", "taken"],
        [(1, 10), (2, 2), (3, 0)],
    )
    assert_same_rows(
        plan_mix(docs, MixConfig({"books": 5, None: 1}, 9))["doc_id", "taken"],
        [(1, 4), (2, 4), (3, 0)],
    )
    with pytest.raises(ValueError, match="not negative"):
        MixConfig([1, -1])


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_mix_word_counts_match_plan(session, monkeypatch, broadcast_rows):
    monkeypatch.setattr(selection, "_BROADCAST_ROWS", broadcast_rows)
    docs = with_clashing_columns(
        documents(session, [*ROWS, *ROWS[100:110], (None, "no id", "a")])
    )
    mixed_df = mix_documents(docs, STANDARD_MIX)
    original_texts = {doc_id: text for doc_id, text, _ in ROWS}
    word_counts = Counter()
    for row in mixed_df.collect():
        assert (
            original_texts[row.doc_id].startswith(row.text)
            and row.n_chars == len(row.text)
            and row["size"] == "extra"
        )
        word_counts[row.doc_id] += len(split_words(row.text))
    assert mixed_df.dtypes == docs.dtypes
    assert word_counts == Counter(
        dict(
            plan_mix(documents(session, ROWS), STANDARD_MIX)[
                "doc_id", "taken"
            ].collect()
        )
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_returns_empty_mix(session, rows):
    assert mix_documents(documents(session, rows), STANDARD_MIX).collect() == []


def test_query_meets_source_budgets(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table(medium_dir, "documents")
    ]
    assert_meets_budgets(queries.source_mix(spark, medium_dir).collect(), rows)
