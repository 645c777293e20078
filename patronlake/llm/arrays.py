"""NumPy helpers for vectorized, bounded-memory text processing within a task."""

import ctypes
import gc
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 1 << 20

_BATCH_SIZE_CONFIGS = {
    "spark.sql.parquet.columnarReaderBatchSize": 512,
    "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES,
}

# Minimum size counted per row, so that batches of null or empty texts are still bounded.
_MIN_ROW_BYTES = 64

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Parquet read batches to 512 rows and Arrow batches to 1 MB, unless already configured.

    Spark's default batches hold thousands of documents, and each task keeps several copies, some off-heap.
    """
    for key, size in _BATCH_SIZE_CONFIGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


def release_memory() -> None:
    """Release memory left by earlier tasks so that a reused worker does not grow across jobs."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    # NumPy and tokenizers allocate outside Arrow's pool, and glibc retains their freed memory until it is trimmed.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive (start, stop) ranges whose total weight, excluding the last item, is below `limit`."""
    if len(weights):
        boundaries = (
            np.flatnonzero(np.diff(counts_to_offsets(weights)[:-1] // limit)) + 1
        )
        yield from pairwise([0, *boundaries.tolist(), len(weights)])


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive batches of about `batch_bytes` bytes without splitting any text."""
    for start, stop in split_by_weight(_byte_lengths(texts), batch_bytes):
        yield texts[start:stop]


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Merge or split record batches to about `batch_bytes` bytes of `text` each, preserving row order."""
    release_memory()
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        row_bytes = _byte_lengths(combined["text"]).clip(_MIN_ROW_BYTES)
        output_batches = [
            combined[start:stop]
            for start, stop in split_by_weight(row_bytes, batch_bytes)
        ]
        yield from output_batches[:-1]
        pending = output_batches[-1:]
    yield from pending
    release_memory()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `values` between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def find_word_spans(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-text counts of the runs of word bytes. Runs never cross text boundaries."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read `lengths` bytes (at most eight) from each start offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return sliding_windows[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing it in eight-byte blocks."""
    lengths = ends - starts
    hashes = splitmix64(read_uint64_prefixes(data, starts, lengths)) + lengths.astype(
        np.uint64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        block_counts = (lengths[long_spans] - 1) // 8
        block_indices = concat_ranges(np.ones_like(block_counts), block_counts)
        block_starts = np.repeat(starts[long_spans], block_counts) + 8 * block_indices
        block_hashes = splitmix64(
            read_uint64_prefixes(
                data,
                block_starts,
                np.repeat(ends[long_spans], block_counts) - block_starts,
            )
        )
        hashes[long_spans] += np.add.reduceat(
            splitmix64(block_hashes + block_indices.astype(np.uint64)),
            counts_to_offsets(block_counts)[:-1],
        )
    return splitmix64(hashes)


def sort_and_deduplicate_runs(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each run of `values`, and return the result with the new run lengths."""
    values = values.copy()
    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))


class HashIndex:
    """Index for bulk lookups in a small set of unsigned hashes. A prefilter on the top bits rejects most misses."""

    _TOP_BITS = 20

    def __init__(self, known_hashes: np.ndarray):
        self._order = np.argsort(known_hashes)
        self._sorted = known_hashes[self._order]
        self._possible = np.zeros(1 << self._TOP_BITS, bool)
        self._possible[self._top(known_hashes)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in `hashes` and their corresponding indices in the known hashes."""
        candidate_indices = np.flatnonzero(self._possible[self._top(hashes)])
        sorted_indices = np.minimum(
            np.searchsorted(self._sorted, hashes[candidate_indices]),
            len(self._sorted) - 1,
        )
        is_match = self._sorted[sorted_indices] == hashes[candidate_indices]
        return candidate_indices[is_match], self._order[sorted_indices[is_match]]

    def _top(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (8 * hashes.itemsize - self._TOP_BITS)).view(
            f"i{hashes.itemsize}"
        )


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()
