"""Tests that Python workers receive text in small batches and keep their memory usage bounded."""

import json
import mmap
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from patronlake.llm.arrays import (
    release_memory,
    rebatch_by_text_size,
    use_small_batches,
)
from patronlake.llm.packing import pack_documents
from patronlake.llm.tokens import DocumentEncoder


def make_two_word_encoder(spark, folder, max_token_id: int) -> DocumentEncoder:
    model = {
        "type": "WordLevel",
        "vocab": {"a": 1, "b": max_token_id},
        "unk_token": "a",
    }
    (folder / "words.json").write_text(
        json.dumps({"model": model, "pre_tokenizer": {"type": "Whitespace"}})
    )
    return DocumentEncoder(spark, str(folder / "words.json"), end_id=0)


def get_rss_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_release_memory_returns_fragmented_heap_memory_to_os():
    arrays = [np.ones(1 << 16, np.uint8) for _ in range(1024)]
    release_memory()
    rss_before = get_rss_bytes()
    arrays[:] = arrays[15::16]
    release_memory()
    assert rss_before - get_rss_bytes() > 40 << 20


def test_arrow_batches_are_limited_to_about_one_megabyte(spark):
    session = spark.newSession()
    use_small_batches(session)
    texts_df = session.range(0, 1000, 1, 1).selectExpr("repeat('x', 5000) AS text")
    counts_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"rows": [len(batch)]}) for batch in batches),
        "rows long",
    )
    row_counts = [count for (count,) in counts_df.collect()]
    assert sum(row_counts) == 1000 and max(row_counts) * 5000 < 1_100_000


def test_small_batches_do_not_increase_sequence_count(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    docs = session.range(0, 12, 1, 1).selectExpr(
        "id AS doc_id", "repeat('a ', if(id < 6, 2, 6)) AS text"
    )
    chunks = pack_documents(
        docs, make_two_word_encoder(spark, tmp_path, 9), capacity=10
    ).collect()
    assert (len(chunks), len({chunk.sequence_id for chunk in chunks})) == (12, 6)


@pytest.mark.parametrize("text", [None, "", "x" * 64])
def test_rebatching_limits_batch_size_and_preserves_all_rows_in_order(text):
    rows = pa.record_batch(
        {"doc_id": range(95), "text": pa.array([text] * 95, pa.string())}
    )
    batches = list(
        rebatch_by_text_size(
            [rows[:0], *(rows[start : start + 7] for start in range(0, 95, 7))], 640
        )
    )
    assert list(map(len, batches)) == [10] * 9 + [5]
    assert pa.concat_batches(batches) == rows


@pytest.mark.parametrize(
    ("largest_id", "most_megabytes"), [(255, 35), (65_535, 45), (65_536, 65)]
)
def test_word_cache_memory_is_bounded_by_token_id_width(
    spark, tmp_path, largest_id, most_megabytes
):
    encoder = make_two_word_encoder(spark, tmp_path, largest_id)
    tracemalloc.start()
    try:
        uncached_ids, cached_ids = (
            encoder.encode(pa.array(["b a b"]))[0].tolist() for _ in range(2)
        )
        allocated_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert uncached_ids == cached_ids == [largest_id, 1, largest_id, 0]
    assert allocated_bytes < most_megabytes << 20
