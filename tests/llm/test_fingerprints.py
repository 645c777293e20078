"""Tests for chunk fingerprints: parity with a byte-by-byte gear hash and robustness to edits."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit

from patronlake.llm import fingerprints
from patronlake.llm.arrays import flatten_bytes
from patronlake.llm.fingerprints import (
    ChunkingConfig,
    containment,
    fingerprint,
    fingerprint_to_hex,
)
from patronlake.operators.frames import create_literal_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns


def compute_chunk_lengths(data: bytes, config: ChunkingConfig) -> list[int]:
    lengths, length, rolling_hash = [], 0, 0
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(fingerprints._GEAR_TABLE[byte])) % 2**16
        length = length + 1
        threshold = 2**16 // config.normal * (0.5 if length <= config.normal else 2)
        if length == config.largest or (
            length >= config.smallest and rolling_hash < threshold
        ):
            lengths, length = [*lengths, length], 0
    return [*lengths, length] if length else lengths


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.text(max_size=200)
        | st.builds(prose, st.integers(), st.integers(0, 300)),
        max_size=6,
    ),
    st.sampled_from(
        [ChunkingConfig(), ChunkingConfig(1, 4, 9), ChunkingConfig(40, 64, 80)]
    ),
)
def test_chunk_boundaries_match_reference_rolling_hash(texts, config):
    boundaries = config.cuts(*flatten_bytes(pa.array(texts, pa.string())))
    expected = [
        length
        for text in texts
        for length in compute_chunk_lengths((text or "").encode(), config)
    ]
    assert (boundaries[1:] - boundaries[:-1]).tolist() == expected


def test_containment_approximates_text_overlap(session):
    text, other = prose(1, 3000), prose(2, 3000)
    cases = [
        (text, text, 1),
        (text, f"shifted by a few bytes {text}", 1),
        (text, text[6000:] + text[:6000], 1),
        (text, prose(3, 400_000) + text, 1),
        (text + other, text, 0.5),
        (text, text[:8000] + other[:4000], 2 / 3),
        (text, other, 0),
        (None, "", 1),
        ("", text, 0),
        (text, None, 0),
    ]
    pairs_df = create_literal_df(
        session, cases, "part string, whole string, expected double"
    )
    rows = pairs_df.select(
        containment(fingerprint(col("part")), fingerprint(col("whole"))), "expected"
    ).collect()
    assert [actual for actual, _ in rows] == pytest.approx(
        [expected for _, expected in rows], abs=0.02
    )


def test_fingerprint_depends_only_on_text(session):
    texts = [*EDGE_CASE_TEXTS, "x" * 10_000, *(prose(i, i) for i in range(1, 150))]
    docs = with_clashing_columns(
        documents(session, enumerate([*texts, *reversed(texts)]))
    )
    fingerprints_df = docs.select(
        coalesce("text", lit("")), fingerprint_to_hex(fingerprint(col("text")))
    )
    distinct_rows = set(fingerprints_df.collect())
    assert (
        len(distinct_rows)
        == len({fingerprint_hex for _, fingerprint_hex in distinct_rows})
        == len(texts) - 1
    )
    assert ("", "") in distinct_rows and fingerprints_df.limit(0).collect() == []


@pytest.mark.parametrize("sizes", [(0, 32, 64), (8, 48, 64), (8, 32, 70_000)])
def test_rejects_invalid_chunk_sizes(sizes):
    with pytest.raises(ValueError):
        ChunkingConfig(*sizes)
