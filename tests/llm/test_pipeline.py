"""Stage-by-stage tests of the corpus pipeline on sample documents with injected synthetic cases."""

import pytest

import corpus_pipeline
from patronlake.llm.tables import read_documents, read_labels
from patronlake.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
    split_words,
)

INJECTED_DOCS = [
    (9001, prose(1, 80) + " stupid idiot, worthless moron, pathetic loser"),
    (9002, prose(2, 80)),
    (9003, prose(2, 80).upper()),
    (9004, prose(3, 200)),
    (9005, prose(3, 190) + " and a new ending"),
    *[(9006, prose(4, 100_000))] * 2,
    (None, prose(5, 80)),
]


def test_each_stage_transforms_previous_stage_output(spark, medium_dir):
    edge_case_docs = [
        (doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 8000)
    ]
    docs = with_clashing_columns(
        read_documents(spark, medium_dir).union(
            documents(spark, [*INJECTED_DOCS, *edge_case_docs])
        )
    )
    input_dtypes, outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, medium_dir))
        outputs.append(docs.collect())

    assert [
        {row.doc_id for row in rows} & set(range(9000, 9010)) for rows in outputs[:3]
    ] == [
        {9002, 9003, 9004, 9005, 9006},
        {9003, 9004, 9005, 9006},
        {9003, 9004, 9006},
    ]
    *_, deduplicated, mixed, chunks = outputs
    assert 750 < len(deduplicated) == len({row.doc_id for row in deduplicated})
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=11)
    assert sorted(row.doc_id for row in chunks if row.piece == 0) == sorted(
        row.doc_id for row in mixed
    )


def test_empty_corpus_produces_no_sequences(spark, small_dir, tmp_path):
    read_documents(spark, small_dir).limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    read_labels(spark, small_dir).limit(0).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path))
    assert chunks.collect() == [] and {"doc_id", "ids", "sequence_id", "offset"} < set(
        chunks.columns
    )
