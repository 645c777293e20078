"""Document fingerprinting with content-defined chunking (FastCDC; Xia et al., 2016).

A rolling gear hash over the last 16 bytes determines chunk boundaries, so an edit moves only nearby boundaries.
The boundary condition is stricter before the normal chunk size and looser after it, which reduces size variance.
A fingerprint is the set of a text's chunks, each packed into a long: a 48-bit digest above a 16-bit length.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    lit,
    size,
    transform,
    try_divide,
)

from patronlake.llm.arrays import (
    flatten_bytes,
    hash_spans,
    counts_to_offsets,
    splitmix64,
    sort_and_deduplicate_runs,
    iter_text_batches,
)

_HASH_BITS = 16
_GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

# FastCDC normalization level: a boundary needs this many more zero bits before the normal size, and as many fewer after.
_NORMALIZATION = 1

_LENGTH_MASK = 0xFFFF


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in UTF-8 bytes. Only the last chunk of a text can be shorter than `smallest`."""

    smallest: int = 8
    normal: int = 32
    largest: int = 256

    def __post_init__(self):
        if not 1 <= self.smallest <= self.normal <= self.largest <= _LENGTH_MASK:
            raise ValueError(
                f"Chunk sizes must ascend from 1 to at most {_LENGTH_MASK}."
            )
        if self.normal.bit_count() != 1 or not 4 <= self.normal <= 8192:
            raise ValueError(
                "The normal chunk size must be a power of two from 4 to 8192."
            )

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the chunk boundaries of the concatenated texts in `data`, which are delimited by `offsets`."""
        # hash[i] = (hash[i - 1] << 1) + gear[byte i], starting from 0 in each text. Vectorized by window doubling.
        hashes = _GEAR_TABLE[data]
        for shift in (1, 2, 4, 8):
            shifted_hashes = np.concatenate(
                [np.zeros(shift, np.uint16), hashes << shift]
            )
            shifted_hashes[np.add.outer(offsets, np.arange(shift))] = 0
            hashes += shifted_hashes[: len(hashes)]
        base_threshold = (1 << _HASH_BITS) // self.normal
        find_strict = (hashes < base_threshold >> _NORMALIZATION).tobytes().find
        find_loose = (hashes < base_threshold << _NORMALIZATION).tobytes().find

        boundaries = [0]
        min_size = self.smallest
        normal_size = self.normal
        max_size = self.largest
        for start, end in pairwise(offsets.tolist()):
            while start < end:
                boundary = (
                    find_strict(1, start + min_size - 1, start + normal_size) + 1
                    or find_loose(1, start + normal_size, start + max_size) + 1
                )
                start = min(boundary or start + max_size, end)
                boundaries.append(start)
        return np.array(boundaries)


def fingerprint(text: Column, chunking: ChunkingConfig = ChunkingConfig()) -> Column:
    """Return the distinct chunk hashes of the full text as an array of longs, empty for null or empty text.

    Identical texts have identical fingerprints, regardless of the other rows in the batch.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        chunk_sets = [
            _compute_chunk_sets(batch, chunking) for batch in iter_text_batches(texts)
        ]
        return pa.concat_arrays(chunk_sets or [pa.array([], pa.list_(pa.int64()))])

    return arrow_udf(fingerprint_batch, "array<long>")(text)


def containment(query: Column, reference: Column) -> Column:
    """Return the length-weighted fraction (0 to 1) of the chunks in `query` that also occur in `reference`.

    An empty `query` fingerprint scores 1 if `reference` is also empty, and 0 otherwise.
    """

    def total_length(chunks: Column) -> Column:
        return aggregate(
            chunks,
            lit(0).cast("long"),
            lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK),
        )

    overlap_ratio = try_divide(
        total_length(array_intersect(query, reference)), total_length(query)
    )
    return coalesce(overlap_ratio, (size(reference) == 0).cast("double"))


def fingerprint_to_hex(chunks: Column) -> Column:
    """Format a fingerprint as space-separated hex values, for file formats that do not support arrays."""
    return array_join(transform(chunks, lambda chunk: F.hex(chunk)), " ")


def _compute_chunk_sets(texts: pa.Array, chunking: ChunkingConfig) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    boundaries = chunking.cuts(data, offsets)
    chunks = hash_spans(data, boundaries[:-1], boundaries[1:]) << 16 | np.diff(
        boundaries
    ).astype(np.uint64)
    chunks, counts = sort_and_deduplicate_runs(
        chunks.view(np.int64), np.diff(np.searchsorted(boundaries, offsets))
    )
    return pa.ListArray.from_arrays(counts_to_offsets(counts), chunks)
