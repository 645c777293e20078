"""Pack tokenized documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001).

Each task streams its input documents into a fixed number of open sequences. No shuffle is required, and
task memory usage is independent of input size.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from patronlake.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
    use_small_batches,
)
from patronlake.llm.tokens import DocumentEncoder

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"

# Bytes of text to buffer before sorting the resulting pieces by length.
_SORT_BUFFER_BYTES = 4 << 20

# The high bits of a sequence ID hold the ID of the partition that produced it.
_SEQUENCE_BITS = 36


class OpenBins:
    """Tracks up to `max_open` partially filled bins, indexed by a bitset of their remaining capacities."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._most_open = max_open
        self._by_free_space: dict[int, list[int]] = defaultdict(list)
        self._bitset = 0
        self.open = 0
        self.used = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting open bin and return the bin ID and the item's offset.

        Opens a new bin if none has room. If that exceeds the limit, the fullest bin is permanently closed.
        """
        if candidate_bits := self._bitset >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self.used
            self.used += 1
        if remaining := free_space - length:
            if self.open == self._most_open:
                self._take(_lowest_set_bit(self._bitset))
            self._by_free_space[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self.open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self.open -= 1
        return bins.pop()


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = 2048,
    open_bins: int = 4096,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per document piece.

    Only documents longer than `capacity` tokens are split, into full-length pieces plus a remainder. Each row
    has the doc_id, the `piece` index, its `start` within the document, its `length`, its `ids` as little-endian
    32-bit integers, and its `sequence_id` and `offset`. Within each buffer of a few megabytes of text, pieces
    are packed longest first to reduce unused space. Ties preserve input order.

    Null or empty text encodes to just the end token. All rows are packed, including duplicates and rows with
    a null doc_id. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be at least 1.")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        for batch in rebatch_by_text_size(batches, _SORT_BUFFER_BYTES):
            token_ids, token_counts = encoder.encode(batch["text"])
            piece_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(batch.num_rows), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * capacity, capacity
            )

            longest_first = np.argsort(-lengths, kind="stable")
            placements = np.empty((len(lengths), 2), np.int64)
            placements[longest_first] = [
                bins.place(length) for length in lengths[longest_first].tolist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(token_ids, counts_to_offsets(lengths)),
                    "sequence_id": placements[:, 0]
                    + (batch["partition"][0].as_py() << _SEQUENCE_BITS),
                    "offset": placements[:, 1],
                }
            )

    use_small_batches(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"), "text", spark_partition_id().alias("partition")
    )
    return texts.mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence_id with its concatenated `ids` and the `doc_ids` and `lengths` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1
