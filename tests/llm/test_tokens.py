"""Tests for tokenization, sequence packing and token files, using the tokenizers library as the reference."""

import json
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from patronlake.llm import queries, tokens
from patronlake.llm.elias_fano import EliasFano
from patronlake.llm.packing import OpenBins, assemble_sequences, pack_documents
from patronlake.llm.token_files import TokenShard, read_token_files, write_token_files
from patronlake.llm.tokens import DocumentEncoder, get_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    prose,
    read_table,
    with_clashing_columns,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"

FRAGMENTS = [
    *"ab Z'sé.,!|<1\n\t\r\x1c\x85\xa0 　́￿Σ漢",
    "  ",
    "'ll",
    "<|endoftext|>",
    "word",
]
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            prose(1, 30_000),
            "x" * 5000,
            *(prose(size, size) for size in range(200)),
        ]
    ),
    *[
        (-(2**63), "lowest id"),
        (2**63 - 1, "highest id"),
        (500, "twice"),
        (500, "twice"),
        (None, "no id"),
    ],
]


@pytest.fixture(scope="module")
def library():
    tokenizers_by_name = {
        name: Tokenizer.from_file(get_tokenizer_path(name)) for name in (BYTES, WORDS)
    }
    return (
        lambda name, text: tokenizers_by_name[name]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@pytest.fixture(scope="module")
def encoders(spark):
    return {
        name: DocumentEncoder(spark, get_tokenizer_path(name), end_id=7)
        for name in (BYTES, WORDS)
    }


def compute_checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(library, encoders, name, texts):
    ids, counts = encoders[name].encode(pa.array(texts, pa.string()))
    expected = [[*library(name, text), 7] for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer_config = json.loads(Path(get_tokenizer_path(BYTES)).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(tokenizer_config))
    expected = Tokenizer.from_file(str(tmp_path / "spaced.json")).encode("one, two").ids
    encoder = DocumentEncoder(spark, str(tmp_path / "spaced.json"), end_id=7)
    assert encoder.encode(pa.array(["one, two"]))[0].tolist() == [*expected, 7]


def test_special_tokens_can_encode_as_plain_text_and_cache_overflow_preserves_ids(
    spark, library, monkeypatch
):
    monkeypatch.setattr(tokens, "_MOST_KNOWN_WORDS", 50)
    encoder = DocumentEncoder(
        spark, get_tokenizer_path(BYTES), end_id=7, plain_specials=True
    )
    assert 50256 not in encoder.encode(pa.array(["a <|endoftext|>"]))[0]
    for text in (prose(seed, 40, vocabulary=80) for seed in range(5)):
        assert encoder.encode(pa.array([text]))[0].tolist() == [
            *library(BYTES, text),
            7,
        ]


@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 4))
def test_open_bins_matches_naive_best_fit(lengths, max_open_bins):
    bins, free_capacities, used_by_bin = (
        OpenBins(12, max_open_bins),
        [],
        defaultdict(int),
    )
    for length in lengths:
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= length), default=12
        )
        if best_fit < 12:
            free_capacities.remove(best_fit)
        if best_fit > length:
            free_capacities = [
                *sorted(free_capacities)[len(free_capacities) == max_open_bins :],
                best_fit - length,
            ]
        bin_id, offset = bins.place(length)
        assert (
            offset == 12 - best_fit == used_by_bin[bin_id]
            and bins.open == len(free_capacities) <= max_open_bins
        )
        used_by_bin[bin_id] += length


@pytest.mark.parametrize("open_bins", [1, 4096])
def test_packing_preserves_all_tokens_and_fills_sequences_contiguously(
    session, library, encoders, open_bins
):
    packed_df = pack_documents(
        with_clashing_columns(documents(session, ROWS)), encoders[WORDS], 64, open_bins
    )
    chunks = sorted(packed_df.collect(), key=lambda chunk: chunk.offset)
    encoded = [(doc_id, [*library(WORDS, text), 7]) for doc_id, text in ROWS]
    assert_same_rows(
        [(*chunk[:3], unpack_token_ids(chunk.ids)) for chunk in chunks],
        [
            (doc_id, start // 64, start, ids[start : start + 64])
            for doc_id, ids in encoded
            for start in range(0, len(ids), 64)
        ],
    )
    sequences = defaultdict(list)
    for chunk in chunks:
        assert chunk.offset == len(sequences[chunk.sequence_id]) <= 64 - chunk.length
        sequences[chunk.sequence_id] += unpack_token_ids(chunk.ids)
    assert {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_packing_query_is_within_half_a_percent_of_optimal_sequence_count(
    spark, library, medium_dir
):
    chunks = queries.best_fit_packing(spark, medium_dir).collect()
    encoded = {
        row["doc_id"]: [*library(WORDS, row["text"]), 0]
        for row in read_table(medium_dir, "documents")
    }
    assert all(
        chunk.ids_crc32 == compute_checksum(encoded[chunk.doc_id][chunk.start :][:2048])
        for chunk in chunks
    )
    assert sum(chunk.length for chunk in chunks) == (
        total_tokens := sum(map(len, encoded.values()))
    )
    assert len({chunk.sequence_id for chunk in chunks}) <= 1.005 * total_tokens / 2048


@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**64 - 1), max_size=700).map(sorted)
)
def test_elias_fano_serialization_round_trip(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        encoded.take([len(values)])


def test_elias_fano_is_near_space_bound_and_rejects_unsorted_input():
    boundaries = np.cumsum(
        [random.Random(seed).randrange(1, 2000) for seed in range(20_000)]
    )
    encoded = EliasFano.encode(boundaries)
    assert (encoded.take(np.arange(20_000)) == boundaries).all()
    assert 8 * len(encoded.to_bytes()) / 20_000 < 2.5 + np.log2(boundaries[-1] / 20_000)
    with pytest.raises(ValueError, match="ascend"):
        EliasFano.encode([2, 1])


@pytest.mark.parametrize("end_id, id_bytes", [(2, 2), (70_000, 4)])
def test_token_files_round_trip(session, library, tmp_path, end_id, id_bytes):
    output_dir = tmp_path / "token files"
    encoder = DocumentEncoder(session, get_tokenizer_path(BYTES), end_id)
    write_token_files(
        with_clashing_columns(documents(session, ROWS)),
        encoder,
        str(output_dir),
        shards=5,
    )
    expected, start = [], 0
    for doc_id, text in sorted(row for row in ROWS if row[0] is not None):
        ids = [*library(BYTES, text), end_id]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)

    manifest = sorted(
        session.read.parquet(str(output_dir / "manifest")).collect(),
        key=lambda row: row.first_doc_id,
    )
    mapped_shards = [
        np.memmap(output_dir / row.file, f"<u{id_bytes}", "r", shape=row.tokens)
        for row in manifest
    ]
    assert len(manifest) == 5 and np.concatenate(mapped_shards).tolist() == [
        token for *_, ids in expected for token in ids
    ]
    first_shard = TokenShard(pa.memory_map(str(output_dir / manifest[0].file)))
    assert first_shard.document(4).tolist() == [
        *library(BYTES, EDGE_CASE_TEXTS[4]),
        end_id,
    ]
    with pytest.raises(KeyError):
        first_shard.document(-1)

    # Simulate a truncated shard left behind by a lost executor.
    (output_dir / "from-0-lost.tokens").write_bytes(b"half a shard")
    actual = read_token_files(session, str(output_dir)).collect()
    assert_same_rows(
        [(*row[:3], unpack_token_ids(row.ids)) for row in actual], expected
    )
    with pytest.raises(ValueError, match="not a complete"):
        TokenShard(pa.memory_map(str(output_dir / "from-0-lost.tokens")))


def test_empty_input_produces_empty_output_and_overwrite_is_rejected(
    session, encoders, tmp_path
):
    empty_df = documents(session, [])
    assert pack_documents(empty_df, encoders[WORDS]).collect() == []
    write_token_files(empty_df, encoders[BYTES], str(tmp_path))
    assert read_token_files(session, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(empty_df, encoders[BYTES], str(tmp_path))


def test_token_query_lists_all_documents_in_order(spark, library, small_dir):
    expected, start = [], 0
    for row in sorted(
        read_table(small_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*library(BYTES, row["text"]), 2]
        expected.append((row["doc_id"], start, len(ids), compute_checksum(ids)))
        start += len(ids)
    assert_same_rows(queries.token_output(spark, small_dir), expected)
