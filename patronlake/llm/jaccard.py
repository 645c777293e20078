"""Exact Jaccard similarity self-join on word n-grams, computed as a blocked sparse matrix product.

If A is the document-by-n-gram incidence matrix, A A^T holds the overlap of every pair of documents. Identical
rows are deduplicated, the remaining rows are partitioned into blocks of bounded size, and each pair of blocks is
multiplied in one task. Three filters, all derived from the set sizes, prune the work:

1. A row is compared with a block only if they share a probe (see `probes`).
2. The row must also be within the size ratio that the threshold allows.
3. In the product, a pair is dropped unless its overlap reaches t (a + b) / (1 + t), for threshold t and sizes a, b.

Tasks return one row per document rather than per pair, so a cluster of near-duplicates adds computation
without a quadratic blowup in rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from patronlake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    rebatch_by_text_size,
    use_small_batches,
)
from patronlake.llm.probes import find_probes
from patronlake.llm.selection import exclude_documents
from patronlake.llm.shingles import (
    count_overlaps,
    compute_set_digests,
    compute_shingle_sets,
)
from patronlake.operators.bloom import filter_possible_matches
from patronlake.operators.components import connected_components
from patronlake.operators.joins import lookup
from patronlake.sources.scratch import materialize

_SHINGLE_SET_KEY = ["digest", "size"]

# Minimum number of n-grams that a row contributes to the size of a block.
_GRAMS_PER_ROW = 512


def find_jaccard_components(
    docs: DataFrame, width: int = 5, percent: int = 75, block_rows: int = 1024
) -> DataFrame:
    """Cluster near-duplicates and return doc_id, `n_shingles`, `component_id` and `n_links` for each row.

    Two rows are linked if the Jaccard similarity of their `width`-word shingle sets is at least `percent` / 100.
    `n_links` counts the other rows that a row links to, and `component_id` is the smallest doc_id in its connected
    component. Shingles are compared by 64-bit hashes. `block_rows` affects performance only.

    A text shorter than `width` words is one shingle. Null, empty and blank texts have no shingles or links.
    Duplicate rows are preserved and link to each other. Rows with a null doc_id are dropped, other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width at least 1.")
    use_small_batches(docs.sparkSession)
    docs = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    profiles = materialize(find_probes(docs, width, percent))
    has_probes = F.size("probes") > 0

    distinct_sets = materialize(
        profiles.filter(has_probes)
        .groupBy(*_SHINGLE_SET_KEY)
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            F.min("probes").alias("probes"),
        )
    )
    candidates = materialize(
        _find_candidate_blocks(
            materialize(_assign_blocks(distinct_sets, block_rows)), percent
        )
    )
    components = _merge_local_components(
        materialize(_multiply_blocks(docs, candidates, width, percent))
    )

    set_results = distinct_sets.join(components, "doc_id", "left").select(
        *_SHINGLE_SET_KEY,
        coalesce("component_id", "doc_id").alias("component_id"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )
    probed_docs = lookup(
        profiles.filter(has_probes).drop("probes"),
        set_results,
        _SHINGLE_SET_KEY,
        "inner",
    )
    singletons = profiles.filter(~has_probes).select(
        "doc_id", "size", "doc_id", lit(0).cast("long")
    )
    return probed_docs.select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "n_links"
    ).union(singletons)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the rows with the smallest doc_id in each connected component, preserving all columns.

    Rows with no words or a null doc_id have no links and are kept. Duplicates of a retained row are also kept.
    """
    components = find_jaccard_components(docs, width, percent)
    return exclude_documents(
        docs, materialize(components.filter("doc_id != component_id").select("doc_id"))
    )


def _assign_blocks(distinct_sets: DataFrame, block_rows: int) -> DataFrame:
    """Assign a `block` to each set that shares a probe, aiming to co-locate sets with the same probes.

    Probes that occur in exactly the same sets form a probe group, and `circles` lists a set's groups. Its largest
    group determines its `family`, and large families are hash-partitioned into blocks.
    """
    postings = distinct_sets.select(
        "doc_id", *_SHINGLE_SET_KEY, "copies", explode("probes").alias("probe")
    )
    probe_groups = (
        postings.groupBy("probe")
        .agg(
            count("*").alias("holders"),
            F.min("doc_id").alias("family"),
            bit_xor("digest").alias("circle"),
        )
        .filter(col("holders") > 1)
    )
    members = materialize(
        lookup(postings, probe_groups, ["probe"], "inner")
        .groupBy("doc_id", *_SHINGLE_SET_KEY, "copies")
        .agg(
            collect_set("circle").alias("circles"),
            F.max(struct("holders", "family"))["family"].alias("family"),
        )
    )
    weight = F.sum(greatest("size", lit(_GRAMS_PER_ROW)))
    block_counts = members.groupBy("family").agg(
        ceil(weight / (block_rows * _GRAMS_PER_ROW)).alias("blocks")
    )
    block_id = xxhash64("family", pmod(xxhash64("digest"), col("blocks")))
    return (
        lookup(members, block_counts, ["family"], "inner")
        .withColumn("block", block_id)
        .drop("family", "blocks")
    )


def _find_candidate_blocks(block_assignments: DataFrame, percent: int) -> DataFrame:
    """Collect each set's `partners`: blocks that share a probe group with it and pass the size filter."""
    postings = block_assignments.withColumn("circle", explode("circles")).drop(
        "circles"
    )
    size_bounds = postings.groupBy("circle", col("block").alias("partner")).agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    size = col("size")
    size_in_range = (100 * size >= percent * col("smallest")) & (
        100 * col("largest") >= percent * size
    )
    return (
        lookup(postings, size_bounds, ["circle"], "inner")
        .filter(size_in_range)
        .groupBy("doc_id", "digest", "copies", "block")
        .agg(collect_set("partner").alias("partners"))
    )


def _multiply_blocks(
    docs: DataFrame, candidates: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return each linked set's `links` count and `anchors`, the smallest doc_id it reaches in each block pair."""
    candidate_docs = filter_possible_matches(docs, candidates, ["doc_id"])
    rows = candidate_docs.mapInArrow(
        partial(_build_matrix_rows, width=width),
        "doc_id long, digest long, grams binary",
    )
    block_pair_rows = (
        rows.dropDuplicates(["doc_id", "digest"])
        .join(candidates, ["doc_id", "digest"])
        .select(
            "doc_id", "copies", "grams", "block", explode("partners").alias("partner")
        )
    )

    def multiply(block_pair: pa.Table) -> pa.Table:
        return _compute_block_pair_links(block_pair, percent)

    return (
        block_pair_rows.groupBy(
            least("block", "partner").alias("left"),
            greatest("block", "partner").alias("right"),
        )
        .applyInArrow(multiply, "doc_id long, anchor long, links long")
        .groupBy("doc_id")
        .agg(F.sum("links").alias("links"), collect_set("anchor").alias("anchors"))
    )


def _merge_local_components(linked_sets: DataFrame) -> DataFrame:
    """Merge per-block-pair components that share a set. The graph contains only anchors, so it is very small."""
    with_anchor = linked_sets.withColumn("anchor", array_min("anchors"))
    labels = materialize(
        connected_components(with_anchor.select("anchor", explode("anchors")))
    )
    min_ids = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    anchor_mapping = lookup(labels, min_ids, ["component"], "inner").select(
        col("node").alias("anchor"), "smallest"
    )
    return lookup(with_anchor.drop("anchors"), anchor_mapping, ["anchor"]).select(
        "doc_id", "links", coalesce("smallest", "anchor").alias("component_id")
    )


def _build_matrix_rows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        hashes, sizes = compute_shingle_sets(batch["text"], width)
        ngrams = to_binary_array(hashes, counts_to_offsets(sizes))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": compute_set_digests(hashes, sizes),
                "grams": ngrams,
            }
        )


def _compute_block_pair_links(rows: pa.Table, percent: int) -> pa.Table:
    """Multiply two blocks, or one block by itself, and return link counts and local components."""
    doc_ids, copies, block, partner = (
        rows[name].to_numpy() for name in ("doc_id", "copies", "block", "partner")
    )
    data, offsets = flatten_bytes(rows["grams"].combine_chunks())
    sizes = np.diff(offsets) // 8
    is_left = block <= partner
    is_right = block >= partner

    overlaps = count_overlaps(data.view(np.uint64), sizes, is_left, is_right)
    left, right = np.nonzero(
        (100 + percent) * overlaps
        >= percent * np.add.outer(sizes[is_left], sizes[is_right])
    )
    left = np.flatnonzero(is_left)[left]
    right = np.flatnonzero(is_right)[right]
    if block[0] == partner[0]:
        left, right = left[left < right], right[left < right]

    links = np.bincount(left, copies[right], len(doc_ids)) + np.bincount(
        right, copies[left], len(doc_ids)
    )
    roots = _find_component_roots(len(doc_ids), left, right)
    min_ids = doc_ids.copy()
    np.minimum.at(min_ids, roots, doc_ids)
    return pa.table(
        {"doc_id": doc_ids, "anchor": min_ids[roots], "links": links.astype(np.int64)}
    ).filter(links > 0)


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
