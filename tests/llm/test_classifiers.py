"""Tests for the language and toxicity classifiers, including held-out evaluation. All insults are synthetic."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, crc32, when

from patronlake.llm import language, queries
from patronlake.llm.identity_terms import IdentitySwapper
from patronlake.llm.language import identify_languages, train_language_model
from patronlake.llm.tables import read_documents, read_labels
from patronlake.llm.toxicity import drop_toxic, train_toxicity_model
from patronlake.operators.frames import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table,
    with_clashing_columns,
)

PHRASES = [
    ("en", "the cat and the hat"),
    ("en", "With THIS, that!"),
    ("de", "die Katze über dem Hut"),
    ("el", "η γάτα"),
]


def grams(text: str) -> list[str]:
    padded = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    return [
        padded[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(padded) - size + 1)
    ]


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("window", [5, 1 << 16])
def test_posteriors_match_reference_naive_bayes(session, monkeypatch, window):
    monkeypatch.setattr(language, "_WINDOW", window)
    rows = [*PHRASES, (None, "ignored"), ("xx", None)]
    train_df = create_literal_df(session, rows, "lang string, text string").coalesce(2)
    model = train_language_model(
        train_df, longest_gram=3, bucket_bits=20, smoothing=0.5
    )
    texts = ["a", "H", "  t, e ", "ü", "Γ", "hut 12 the"]

    def compute_joint_score(label: str, text: str) -> float:
        counts = Counter(
            ngram
            for lang, phrase in PHRASES
            if lang == label
            for ngram in grams(phrase)
        )
        likelihood = math.prod(
            (counts[ngram] + 0.5) / (counts.total() + 0.5 * 2**20)
            for ngram in grams(text)
        )
        return likelihood * sum(lang == label for lang, _ in PHRASES)

    assert model.languages == ("de", "el", "en")
    for row in identify_languages(
        documents(session, enumerate(texts)), model
    ).collect():
        joint_scores = {
            label: compute_joint_score(label, row.text) for label in model.languages
        }
        assert row.lang_pred == max(joint_scores, key=joint_scores.get)
        assert row.score == pytest.approx(
            joint_scores[row.lang_pred] / sum(joint_scores.values()), rel=1e-4
        )


def test_language_id_handles_edge_cases_ties_and_empty_training_set(session):
    train_df = create_literal_df(
        session,
        [("b", "same"), ("a", "same"), ("c", "zzz")],
        "lang string, text string",
    )
    texts = [*EDGE_CASE_TEXTS, "same", "same", "same " * 30_000 + "zzz " * 300_000]
    docs = with_clashing_columns(documents(session, enumerate(texts)))
    predictions = sorted(
        identify_languages(docs, train_language_model(train_df)).collect()
    )
    has_no_letter = [not any(map(str.isalpha, text or "")) for text in texts]
    assert [
        (row.lang_pred, row.score) == ("und", 0) for row in predictions
    ] == has_no_letter
    assert [(row.lang_pred, round(row.score, 3)) for row in predictions[-3:]] == [
        ("a", 0.5),
        ("a", 0.5),
        ("c", 1),
    ]
    assert list(predictions[0].asDict()) == docs.columns

    untrained_model = train_language_model(train_df.limit(0))
    assert {
        row.lang_pred for row in identify_languages(docs, untrained_model).collect()
    } == {"und"}
    assert identify_languages(docs.limit(0), untrained_model).collect() == []


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_table(medium_dir, "documents")
    }
    predictions = queries.language_id(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: assign_fold(doc_id, 4) == 2 for doc_id in true_langs
    }
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_counterfactuals_swap_whole_terms_within_sentences():
    pairs = list(
        IdentitySwapper().pairs("Many amendments. Muslim WOMEN wrote! People read")
    )
    assert pairs == [
        (" muslim women wrote", " local people wrote"),
        (" muslim women wrote", " christian men wrote"),
        (" people read", " women read"),
    ]


def test_counterfactual_pairing_prevents_false_positives_on_identity_terms(session):
    rng = random.Random(1)
    groups = ("muslims", "gays", "women")

    def make_toxic_text(seed: int) -> str:
        insult = rng.choice(["vile", "rotten", f"rare{prose(seed, 1)}"[::-1]])
        return f"{prose(seed, 6)}. All {rng.choice(groups)} are {insult}."

    texts = [
        make_toxic_text(i) if i % 4 == 0 else f"{prose(i, 6)}. All roads are open."
        for i in range(600)
    ]
    labels = create_literal_df(
        session, [(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int"
    )
    eval_df = documents(
        session,
        enumerate(
            [*(f"All {group} are welcome." for group in groups), "All cooks are vile."]
        ),
    )

    def train_and_predict(pairing: float) -> list[bool]:
        model = train_toxicity_model(
            documents(session, enumerate(texts)), labels, pairing=pairing
        )
        return [
            score >= 0.5
            for _, score in sorted(
                eval_df.select("doc_id", model.score(col("text"))).collect()
            )
        ]

    assert train_and_predict(0.0)[:3] == [True] * 3
    assert train_and_predict(1.0) == [False, False, False, True]


def test_drop_toxic_scores_full_text_and_keeps_edge_cases(session):
    texts = [prose(i, 30) + " vile, “rotten” fool" * (i % 5 == 0) for i in range(200)]
    label_rows = [
        *((i, int(i % 5 == 0)) for i in range(200)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels = create_literal_df(session, label_rows, "doc_id long, toxic int")
    train_df = with_clashing_columns(documents(session, enumerate(texts)))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(1, 200_000)),
        (50, "again"),
        (None, "no id"),
    ]
    docs = with_clashing_columns(
        documents(session, [*rows, (99, prose(2, 200_000) + " VILE rotten fool" * 300)])
    )
    model = train_toxicity_model(train_df, labels, most_examples=150)
    assert_same_rows(drop_toxic(docs, model), docs.filter("doc_id IS DISTINCT FROM 99"))
    assert drop_toxic(docs.limit(0), model).collect() == []
    for degenerate_labels in (labels.limit(0), labels.filter("toxic = 0")):
        assert (
            drop_toxic(docs, train_toxicity_model(train_df, degenerate_labels)).count()
            == len(rows) + 1
        )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table(data_dir, "labels")
    }
    predictions = queries.toxicity(spark, data_dir).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in predictions
    )
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted)
        for row in predictions
        if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.88 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.97 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_toxicity_precision_and_recall_with_small_training_set(spark, samples):
    docs = read_documents(spark, str(samples / "sf0.1"))
    labels = read_labels(spark, str(samples / "sf0.1"))
    is_train = crc32(col("doc_id").cast("string")) % 10 == 1
    model = train_toxicity_model(docs, labels.filter(is_train))
    scored_df = docs.join(labels.filter(~is_train), "doc_id").select(
        "toxic", model.score(col("text")) >= 0.5
    )
    confusion_matrix = Counter(map(tuple, scored_df.collect()))
    assert confusion_matrix[1, True] >= 0.8 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[1, True] >= 0.97 * (
        confusion_matrix[1, True] + confusion_matrix[0, True]
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    def is_in_fold(num_folds: int, fold: int):
        return crc32(col("doc_id").cast("string")) % num_folds == fold

    wrong_lang = when(is_in_fold(4, 2), "xx").otherwise(col("lang"))
    wrong_label = when(is_in_fold(5, 0), 1 - col("toxic")).otherwise(col("toxic"))
    read_documents(spark, small_dir).withColumn("lang", wrong_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    read_labels(spark, small_dir).withColumn("toxic", wrong_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    for query in (queries.language_id, queries.toxicity):
        assert_same_rows(query(spark, str(tmp_path)), query(spark, small_dir))
