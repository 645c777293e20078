"""Prefix filtering: select the n-grams used to find candidate pairs in a similarity join.

With n-grams globally ordered by ascending frequency, two sets with Jaccard similarity of at least t must
share an n-gram in their prefixes of length n - ceil(t n) + 1 (Bayardo, Ma and Srikant, 2007). A document's
probes are the prefix n-grams that also occur in another document. Most documents have none.

Selecting probes requires the document frequency of every n-gram. Entries are partitioned by hash range and
shuffled as packed arrays of hashes truncated to 32 bits. A collision can add a probe but never drops one.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, col, desc, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from patronlake.llm.arrays import (
    HashIndex,
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
    splitmix64,
)
from patronlake.llm.selection import in_hash_sample
from patronlake.llm.shingles import compute_set_digests, compute_shingle_sets
from patronlake.session import get_shuffle_partitions
from patronlake.sources.scratch import materialize

# Target bytes of text per n-gram counting task.
_TEXT_BYTES_PER_PARTITION = 16 << 20
_BATCH_BYTES = 2 << 20

# Sampling only sizes partitions and detects n-grams that would cause skew. It does not affect results.
_SAMPLED_DOCUMENTS = 2048
_MIN_SAMPLE_FRACTION = 1e-5
_COMMON_NGRAM_MIN_COUNT = 4
_MAX_COMMON_NGRAMS = 200_000

# Each message holds either a document profile (doc_id through common_probes) or packed matrix entries.
_MESSAGE_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.int64(),
        "counted": pa.int64(),
        "common_probes": pa.list_(pa.int64()),
        "gram_part": pa.int64(),
        "owners": pa.binary(),
        "grams": pa.binary(),
        "holders": pa.binary(),
    }
)


def find_probes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the shingle set's `size`, `digest` and `probes` for each (doc_id, text) row."""
    spark = docs.sparkSession
    text_bytes, common_ngrams = _estimate_corpus_stats(docs, width)
    parts = max(
        get_shuffle_partitions(spark), math.ceil(text_bytes / _TEXT_BYTES_PER_PARTITION)
    )
    common_broadcast = spark.sparkContext.broadcast(common_ngrams)
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    profiles = (
        docs.mapInArrow(
            partial(
                _scatter_ngrams,
                width=width,
                percent=percent,
                parts=parts,
                common=common_broadcast,
            ),
            message_schema,
        )
        .repartitionById(parts, "part")
        .mapInArrow(partial(_count_document_frequencies, parts=parts), message_schema)
        .repartitionById(parts, "part")
        .mapInArrow(
            partial(_choose_probes, percent=percent),
            "doc_id long, size long, digest long, common_probes array<long>, rare_probes array<long>",
        )
    )
    return profiles.select(
        "doc_id",
        "size",
        "digest",
        array_union("rare_probes", "common_probes").alias("probes"),
    )


def _estimate_corpus_stats(docs: DataFrame, width: int) -> tuple[float, np.ndarray]:
    """Estimate the total text size in bytes and list the common n-grams in ascending order of frequency."""
    fraction = min(
        1.0, max(_SAMPLED_DOCUMENTS / max(docs.count(), 1), _MIN_SAMPLE_FRACTION)
    )
    sample = materialize(docs.where(in_hash_sample(fraction)).select("text"))

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield pa.record_batch(
                {"gram": compute_shingle_sets(batch["text"], width)[0].view(np.int64)}
            )

    common_ngrams = (
        sample.mapInArrow(extract_ngrams, "gram long")
        .groupBy("gram")
        .count()
        .where(col("count") >= _COMMON_NGRAM_MIN_COUNT)
        .orderBy(desc("count"), "gram")
        .limit(_MAX_COMMON_NGRAMS)
        .collect()
    )
    sampled_bytes = sample.select(F.sum(octet_length("text"))).first()[0] or 0
    return sampled_bytes / fraction, np.array(
        [row.gram for row in reversed(common_ngrams)], np.int64
    ).view(np.uint64)


def _scatter_ngrams(
    batches: Iterator[pa.RecordBatch],
    width: int,
    percent: int,
    parts: int,
    common: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Emit document profiles and partition n-grams for counting, skipping common ones, which always sort last."""
    common_index = HashIndex(common.value)
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        doc_ids = batch["doc_id"].to_numpy()
        hashes, sizes = compute_shingle_sets(batch["text"], width)
        row_indices = np.repeat(np.arange(len(doc_ids)), sizes)

        common_positions, ranks = common_index.find(hashes)
        common_counts = np.bincount(
            row_indices[common_positions], minlength=len(doc_ids)
        )
        rare_counts = sizes - common_counts
        probe_counts = np.clip(
            _prefix_lengths(sizes, percent) - rare_counts, 0, common_counts
        )
        ranks = ranks[np.lexsort((ranks, row_indices[common_positions]))][
            concat_ranges(counts_to_offsets(common_counts)[:-1], probe_counts)
        ]
        yield _build_message_batch(
            part=_partition_for_docs(doc_ids, parts),
            doc_id=doc_ids,
            size=sizes,
            digest=compute_set_digests(hashes, sizes),
            counted=rare_counts,
            common_probes=pa.ListArray.from_arrays(
                counts_to_offsets(probe_counts), ~ranks
            ),
        )

        hashes = np.delete(hashes, common_positions)
        row_indices = np.delete(row_indices, common_positions)
        packed_entries = _pack_by_partition(
            (hashes >> 32) * parts >> 32,
            owners=doc_ids[row_indices],
            grams=hashes.astype(np.uint32),
        )
        yield _build_message_batch(gram_part=packed_entries["part"], **packed_entries)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    """Count this partition's shared n-grams and route their frequencies to the documents that contain them."""
    profiles, packed_entries = _split_messages(batches)
    yield from profiles.to_batches()
    if packed_entries.num_rows:
        ngrams = _unpack(packed_entries["grams"], np.uint32)
        sorted_ngrams = np.sort(ngrams)
        shared_ngrams, duplicate_counts = np.unique(
            sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]],
            return_counts=True,
        )
        shared_positions, ngram_indices = HashIndex(shared_ngrams).find(ngrams)
        doc_frequencies = (duplicate_counts + 1).astype(np.uint32)[ngram_indices]
        doc_ids = _unpack(packed_entries["owners"], np.int64)[shared_positions]
        packed_frequencies = _pack_by_partition(
            _partition_for_docs(doc_ids, parts),
            owners=doc_ids,
            grams=ngrams[shared_positions],
            holders=doc_frequencies,
        )
        yield _build_message_batch(
            gram_part=np.full(
                len(packed_frequencies["part"]), packed_entries["gram_part"][0].as_py()
            ),
            **packed_frequencies,
        )


def _choose_probes(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Select probes from each document's prefix, which holds its unshared n-grams first, then the rarest shared ones."""
    profiles, packed_entries = _split_messages(batches)
    if not profiles.num_rows:
        return
    entry_doc_ids = _unpack(packed_entries["owners"], np.int64)
    entry_counts = pc.binary_length(packed_entries["grams"]).to_numpy() // 4
    ngrams = np.repeat(
        packed_entries["gram_part"].to_numpy() << 32, entry_counts
    ) | _unpack(packed_entries["grams"], np.uint32)
    order = np.lexsort(
        (ngrams, _unpack(packed_entries["holders"], np.uint32), entry_doc_ids)
    )
    entry_doc_ids = entry_doc_ids[order]
    ngrams = ngrams[order]

    doc_ids, sizes, rare_counts = (
        profiles[name].to_numpy() for name in ("doc_id", "size", "counted")
    )
    doc_offsets = np.searchsorted(entry_doc_ids, doc_ids)
    shared_counts = np.searchsorted(entry_doc_ids, doc_ids, side="right") - doc_offsets
    probe_counts = np.clip(
        _prefix_lengths(sizes, percent) - (rare_counts - shared_counts),
        0,
        shared_counts,
    )
    # Entries from rows with the same doc_id are indistinguishable, so use all of them as probes.
    _, inverse_indices, rows_per_id = np.unique(
        doc_ids, return_inverse=True, return_counts=True
    )
    probe_counts = np.where(
        rows_per_id[inverse_indices] > 1, shared_counts, probe_counts
    )
    is_first_occurrence = np.concatenate(
        [
            [True],
            (entry_doc_ids[1:] != entry_doc_ids[:-1]) | (ngrams[1:] != ngrams[:-1]),
        ]
    )[: len(ngrams)]
    distinct_offsets = counts_to_offsets(is_first_occurrence)
    starts = distinct_offsets[doc_offsets]
    stops = distinct_offsets[doc_offsets + probe_counts]

    probes = pa.ListArray.from_arrays(
        counts_to_offsets(stops - starts),
        ngrams[is_first_occurrence][concat_ranges(starts, stops - starts)],
    )
    result = profiles.select(
        ["doc_id", "size", "digest", "common_probes"]
    ).append_column("rare_probes", probes)
    yield from result.to_batches()


def _prefix_lengths(sizes: np.ndarray, percent: int) -> np.ndarray:
    return sizes * (100 - percent) // 100 + 1


def _partition_for_docs(doc_ids: np.ndarray, parts: int) -> np.ndarray:
    return splitmix64(doc_ids.view(np.uint64)) % parts


def _build_message_batch(**columns) -> pa.RecordBatch:
    null_column = pa.nulls(len(columns["part"]))
    arrays = [
        pa.array(columns.get(field.name, null_column)).cast(field.type)
        for field in _MESSAGE_SCHEMA
    ]
    return pa.record_batch(arrays, _MESSAGE_SCHEMA)


def _split_messages(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, pa.Table]:
    """Split a partition's messages into document profiles and packed entries."""
    profiles, packed_entries = [], []
    for batch in (batch.cast(_MESSAGE_SCHEMA) for batch in batches):
        profiles.append(batch.filter(batch["doc_id"].is_valid()))
        packed_entries.append(batch.filter(batch["doc_id"].is_null()))
    return pa.Table.from_batches(profiles, _MESSAGE_SCHEMA), pa.Table.from_batches(
        packed_entries, _MESSAGE_SCHEMA
    )


def _pack_by_partition(parts: np.ndarray, **columns: np.ndarray) -> dict:
    """Return one row per non-empty target partition, with its slice of each column packed as a binary value."""
    parts = parts.astype(np.min_scalar_type(parts.max(initial=0)))
    order = np.argsort(parts, kind="stable")
    counts = np.bincount(parts)
    nonempty_partitions = np.flatnonzero(counts)
    offsets = counts_to_offsets(counts[nonempty_partitions])
    return {"part": nonempty_partitions} | {
        name: to_binary_array(values[order], offsets)
        for name, values in columns.items()
    }


def _unpack(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.uint8), *(flatten_bytes(chunk)[0] for chunk in packed.chunks)]
    ).view(kind)
