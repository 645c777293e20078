"""Build rows of the document-by-n-gram incidence matrix and multiply row blocks to count overlaps."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronlake.llm.arrays import (
    flatten_bytes,
    hash_spans,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
    sort_and_deduplicate_runs,
    split_by_weight,
    find_word_spans,
)

# Use dense multiplication for columns that contribute to more than this fraction of the output cells.
_DENSITY_THRESHOLD = 1 / 512

_CELLS_PER_BATCH = 1 << 21


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's `width`-word shingles and the hash count per text.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words produces
    a single shingle containing all of them, and a text with no words produces none.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, ends, word_counts = find_word_spans(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )

    # Zero-pad each text so that short texts still form a full shingle.
    padded_offsets = counts_to_offsets(word_counts + width - 1)
    word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_spans(
        data, starts, ends
    )
    rolling_hashes = word_hashes[:-width].copy()
    for step in range(1, width):
        rolling_hashes *= 0x9E3779B97F4A7C15
        rolling_hashes += word_hashes[step : step - width]

    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return sort_and_deduplicate_runs(
        splitmix64(rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]),
        shingle_counts,
    )


def compute_set_digests(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit digest for each set. Equal sets have equal digests."""
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)]
    )
    return np.diff(prefix_sums[counts_to_offsets(sizes)]).view(np.int64)


def count_overlaps(
    hashes: np.ndarray, sizes: np.ndarray, left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Count shared n-grams per document pair as L @ R.T, where L and R are the rows selected by the masks.

    Sparse columns are accumulated pair by pair. Dense columns, typical of near-duplicate clusters, are
    expanded into dense blocks and multiplied with BLAS.
    """
    unique_hashes, columns = np.unique(hashes, return_inverse=True)
    left, right = (
        _IncidenceBlock(columns, len(unique_hashes), sizes, row_mask)
        for row_mask in (left_mask, right_mask)
    )
    product = np.zeros((left.height, right.height), np.int64)
    pair_counts = left.counts * right.counts
    is_dense = pair_counts > product.size * _DENSITY_THRESHOLD

    dense_columns = np.flatnonzero(is_dense)
    columns_per_batch = max(_CELLS_PER_BATCH // max(left.height, right.height, 1), 1)
    for start in range(0, len(dense_columns), columns_per_batch):
        batch_columns = dense_columns[start : start + columns_per_batch]
        product += (left.dense(batch_columns) @ right.dense(batch_columns).T).astype(
            np.int64
        )

    sparse_columns = np.flatnonzero((pair_counts > 0) & ~is_dense)
    for start, stop in split_by_weight(pair_counts[sparse_columns], _CELLS_PER_BATCH):
        batch_columns = sparse_columns[start:stop]
        entry_columns = np.repeat(batch_columns, left.counts[batch_columns])
        cell_indices = np.repeat(
            left.rows(batch_columns), right.counts[entry_columns]
        ) * right.height + right.rows(entry_columns)
        product += np.bincount(cell_indices, minlength=product.size).reshape(
            product.shape
        )
    return product


class _IncidenceBlock:
    """A subset of incidence matrix rows in compressed sparse column (CSC) layout."""

    def __init__(
        self, columns: np.ndarray, width: int, sizes: np.ndarray, row_mask: np.ndarray
    ):
        columns = columns[np.repeat(row_mask, sizes)]
        self.height = int(row_mask.sum())
        self.counts = np.bincount(columns, minlength=width)
        self._starts = counts_to_offsets(self.counts)
        self._rows = np.repeat(np.arange(self.height), sizes[row_mask])[
            np.argsort(columns)
        ]

    def rows(self, columns: np.ndarray) -> np.ndarray:
        """Return the row indices of the nonzero entries in `columns`, grouped by column."""
        return self._rows[concat_ranges(self._starts[columns], self.counts[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return `columns` as a dense 0/1 matrix."""
        matrix = np.zeros((self.height, len(columns)), np.float32)
        matrix[
            self.rows(columns), np.repeat(np.arange(len(columns)), self.counts[columns])
        ] = 1
        return matrix
