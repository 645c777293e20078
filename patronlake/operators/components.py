"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from patronlake.operators.joins import HotKeys, find_hot_keys, lookup
from patronlake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with a member of its `component`, ignoring self-loops.

    In each iteration, every node picks itself or a neighbour as leader by smallest hash, and nodes with
    the same leader are merged. This removes a constant fraction of the nodes regardless of topology, so
    the iteration count is logarithmic in the size of the largest component and the graph keeps shrinking.
    Every iteration is materialized, and high-degree nodes are salted in all joins.
    """
    remaining_edges = materialize(_symmetrize_edges(edges.toDF("node", "neighbour")))
    iterations: list[tuple[DataFrame, HotKeys]] = []
    while not remaining_edges.isEmpty():
        hot_keys = find_hot_keys(remaining_edges, ["node"])
        leaders = materialize(_select_leaders(remaining_edges, seed=len(iterations)))
        relabelled = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(remaining_edges, leaders, hot_keys),
            leaders,
            hot_keys,
        )
        remaining_edges = materialize(
            relabelled.filter(col("node") != col("neighbour")).distinct()
        )
        iterations.append((leaders, hot_keys))

    labels = remaining_edges.toDF("node", "component")
    for leaders, hot_keys in reversed(iterations):
        relabelled = lookup(
            leaders,
            labels.withColumnRenamed("node", "leader"),
            ["leader"],
            hot=hot_keys,
        )
        labels = relabelled.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    non_loop_edges = edges.filter(col("node") != col("neighbour"))
    return non_loop_edges.select(
        inline(array(struct("node", "neighbour"), reversed_edge))
    ).distinct()


def _relabel_and_reverse_edges(
    edges: DataFrame, leaders: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each edge's source with its leader and reverse the edge, so a second call relabels the other end."""
    joined = lookup(edges, leaders, ["node"], "inner", hot=hot_keys)
    return joined.select("neighbour", "leader").toDF("node", "neighbour")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("rank"), col(column).alias("id")
        )

    min_hash_node = F.min(least(build_sort_key("node"), build_sort_key("neighbour")))
    return edges.groupBy("node").agg(min_hash_node["id"].alias("leader"))
