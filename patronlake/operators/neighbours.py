"""An exact k-nearest-neighbour join for low-dimensional points.

A k-d tree built from a bounded sample partitions the candidates into similarly sized leaves (the `box`
column), as a range partitioner does in one dimension. Each query first searches its own leaf. The k-th
distance becomes its search radius (the `reach` column). Only leaves within that radius can contain
closer candidates, so only those are searched in the second pass.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from patronlake.operators import boxes
from patronlake.operators.boxes import (
    find_leaves_within_radius,
    build_kd_tree,
    find_nearest_in_tile,
)
from patronlake.sources.scratch import materialize

# Pickle the helper module by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(boxes)

_SAMPLES_PER_LEAF = 16
_MAX_SAMPLE_SIZE = 1_000_000

# Regardless of leaf size, a task compares about this many queries with as many candidates at a time.
_TILE = 2048


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, box_size: int = 512
) -> DataFrame:
    """Return each query's `k` nearest candidates as query_id, neighbour_no, neighbour_id and distance.

    Both DataFrames must have a unique string ID followed by the same number of non-null coordinates.
    """
    axes = [f"x{axis}" for axis in range(len(queries.columns) - 1)]
    queries = queries.toDF("query_id", *axes)
    # At most k candidates with identical coordinates are needed. Spark also applies this limit before the shuffle.
    row_number = F.row_number().over(Window.partitionBy(*axes).orderBy("neighbour_id"))
    ranked = candidates.toDF("neighbour_id", *axes).withColumn("place", row_number)
    candidates = materialize(ranked.where(col("place") <= k).drop("place"))

    tree = _build_tree_from_sample(
        candidates.select(*axes), max(k, _SAMPLES_PER_LEAF), box_size
    )
    candidates = materialize(_assign_leaves(candidates, axes, tree))
    queries = materialize(_assign_leaves(queries, axes, tree))
    own_leaf_matches = materialize(
        _keep_k_nearest(
            _search_leaves(
                queries.withColumn("reach", lit(np.inf)), candidates, axes, k
            ),
            k,
        )
    )

    radii = own_leaf_matches.groupBy("query_id").agg(F.max("distance").alias("reach"))
    queries_with_radius = queries.withColumnRenamed("box", "home").join(
        radii, "query_id"
    )
    probes = materialize(
        _assign_leaves(queries_with_radius, axes, tree).where(col("box") != col("home"))
    )
    return _keep_k_nearest(
        own_leaf_matches.drop("neighbour_no").unionByName(
            _search_leaves(probes, candidates, axes, k)
        ),
        k,
    )


def _build_tree_from_sample(
    points: DataFrame, samples_per_leaf: int, box_size: int
) -> np.ndarray:
    fraction = min(
        1.0, samples_per_leaf / box_size, _MAX_SAMPLE_SIZE / max(points.count(), 1)
    )
    sample = points.sample(fraction, seed=1).toArrow().to_pandas()
    return build_kd_tree(sample.to_numpy(float), samples_per_leaf)


def _assign_leaves(rows: DataFrame, axes: Sequence[str], tree: np.ndarray) -> DataFrame:
    """Assign each row to its own leaf and, if it has a `reach`, replicate it to every other leaf in that radius."""
    broadcast_tree = rows.sparkSession.sparkContext.broadcast(tree)

    def assign_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            radii = (
                batch["reach"].to_numpy() if "reach" in batch else np.zeros(len(batch))
            )
            for indexes, leaf_ids in find_leaves_within_radius(
                broadcast_tree.value, batch[axes].to_numpy(float), radii
            ):
                yield batch.iloc[indexes].assign(box=leaf_ids)

    return rows.mapInPandas(
        assign_batches, rows.withColumn("box", lit(None).cast("long")).schema
    )


def _search_leaves(
    probes: DataFrame, candidates: DataFrame, axes: Sequence[str], k: int
) -> DataFrame:
    """Find the nearest candidates within the search radius in each probed leaf, splitting large leaves into tiles."""

    def count_blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("box").agg(ceil(count("*") / _TILE).alias(name))

    # Safe to broadcast: one row per leaf, and the sample size bounds the number of leaves.
    grid = broadcast(
        count_blocks(probes, "rows").join(count_blocks(candidates, "columns"), "box")
    )

    def group_by_tile(
        rows: DataFrame, id_column: str, hashed_dim: str, replicated_dim: str
    ):
        return (
            rows.join(grid, "box")
            .withColumn(hashed_dim, pmod(xxhash64(id_column), hashed_dim))
            .withColumn(
                replicated_dim, explode(sequence(lit(0), col(replicated_dim) - 1))
            )
            .groupBy("box", "rows", "columns")
        )

    def search_tile(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        query_idx, candidate_idx, distances = find_nearest_in_tile(
            query_pdf[axes].to_numpy(float), candidate_pdf[axes].to_numpy(float), k
        )
        within_radius = distances < query_pdf["reach"].to_numpy()[query_idx]
        return pd.DataFrame(
            {
                "query_id": query_pdf["query_id"].to_numpy()[query_idx[within_radius]],
                "neighbour_id": candidate_pdf["neighbour_id"].to_numpy()[
                    candidate_idx[within_radius]
                ],
                "distance": distances[within_radius],
            }
        )

    return (
        group_by_tile(probes, "query_id", "rows", "columns")
        .cogroup(group_by_tile(candidates, "neighbour_id", "columns", "rows"))
        .applyInPandas(
            search_tile, "query_id string, neighbour_id string, distance double"
        )
    )


def _keep_k_nearest(matches: DataFrame, k: int) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    ranked = matches.select(
        "query_id", row_number.alias("neighbour_no"), "neighbour_id", "distance"
    )
    return ranked.where(col("neighbour_no") <= k)
