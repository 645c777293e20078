"""K-means clustering of customers by behaviour, as an alternative to the fixed spend segments."""

import math
from collections.abc import Iterator, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    var_pop,
    when,
    xxhash64,
)

from patronlake.operators.frames import create_literal_df, named
from patronlake.plans.gold import TICKET_COUNT_SPEC
from patronlake.sources.scratch import materialize
from patronlake.sources.warehouse import Warehouse

SCALING = "behaviour_scaling"
MEANS = "behaviour_means"
MEMBERS = "behaviour_clusters"

MEASURES = ("total_orders", "total_spend", "web_events", "ticket_total")

# K-means can converge to a poor local optimum, so try up to this many seeds until it beats the spend segments.
RANDOM_STARTS = 3

# Clustering has converged when at most this fraction of customers is closer to another cluster's centroid.
MAX_MISASSIGNED_FRACTION = 0.01
_MOST_STEPS = 200

_SCALED_COLUMNS = tuple(f"scaled_{name}" for name in MEASURES)


class ClusteringConvergenceError(RuntimeError):
    """Raised when no clustering converges with inertia at or below that of the spend segments."""


def behaviour_clusters(
    warehouse: Warehouse, profile: DataFrame, n_clusters: int = 5
) -> DataFrame:
    """Assign each customer to one of `n_clusters` clusters, and write the scaling stats, centroids and assignments.

    The features are four log-transformed, standardised measures. Clusters are numbered in ascending
    order of mean spend.
    """
    customers = materialize(
        profile.filter(isnotnull("customer_id"))
        .withColumn("ticket_total", sum(map(col, TICKET_COUNT_SPEC.by_label)))
        .select("customer_id", *MEASURES, "customer_segment")
    )
    scaling = _compute_scaling_stats(customers)
    points = customers.withColumns(
        {
            scaled_col: (log1p(name) - mean) / stddev if stddev else lit(0.0)
            for scaled_col, (name, mean, stddev) in zip(
                _SCALED_COLUMNS, scaling, strict=True
            )
        }
    )
    labelled_df, clusters = _fit_best_clustering(points, n_clusters)
    clusters.sort(
        key=lambda cluster: (cluster.mean[MEASURES.index("total_spend")], cluster.mean)
    )

    spark = warehouse.spark
    centroids = create_literal_df(
        spark,
        [
            (cluster.label, number, cluster.customers, cluster.mean)
            for number, cluster in enumerate(clusters, 1)
        ],
        "label long, cluster_no int, customers long, mean array<double>",
    )
    distance = sqrt(
        sum((col(name) - col("mean")[i]) ** 2 for i, name in enumerate(_SCALED_COLUMNS))
    )
    assignments = labelled_df.join(broadcast(centroids), "label").select(
        "customer_id", *MEASURES, "cluster_no", distance.alias("distance")
    )
    with warehouse.change() as txn:
        txn.replace(
            SCALING,
            create_literal_df(
                spark, scaling, "measure string, log_mean double, log_deviation double"
            ),
        )
        txn.replace(MEANS, centroids.drop("label"))
        return txn.replace(MEMBERS, assignments)


def _compute_scaling_stats(customers: DataFrame) -> list[tuple[str, float, float]]:
    def compute_log_stats(name: str) -> Column:
        stddev = when(F.min(name) < F.max(name), stddev_pop(log1p(name))).otherwise(0.0)
        return struct(avg(log1p(name)), stddev)

    stats = customers.agg(
        *named({name: compute_log_stats(name) for name in MEASURES})
    ).first()
    return [(name, *stats[name]) for name in MEASURES]


def _fit_best_clustering(
    points: DataFrame, n_clusters: int
) -> tuple[DataFrame, list[Row]]:
    """Return the points with a `label` column and a summary per cluster. Fits on distinct points weighted by count."""
    distinct_points = materialize(points.groupBy(*_SCALED_COLUMNS).count())
    if distinct_points.count() <= n_clusters:
        labelled_df = points.withColumn("label", xxhash64(*_SCALED_COLUMNS))
        return labelled_df, _summarize_clusters(labelled_df, "label")

    segments = _summarize_clusters(points, "customer_segment")
    baseline_inertia = (
        _compute_inertia(segments) * (1 + 1e-12)
        if len(segments) <= n_clusters
        else math.inf
    )
    for centroids in _starts(distinct_points, segments, n_clusters):
        labelled_df, clusters = _run_lloyd_iterations(points, centroids, n_clusters)
        if _compute_inertia(clusters) <= baseline_inertia:
            return labelled_df, clusters
    raise ClusteringConvergenceError(
        f"No start gave {n_clusters} clusters that are as tight as the spend segments."
    )


def _starts(
    distinct_points: DataFrame, segments: Sequence[Row], n_clusters: int
) -> Iterator[list[list[float]]]:
    """Yield initial centroids from seeded k-means runs, then the segment centroids as a fallback.

    Starting from the segment centroids guarantees inertia no worse than that of the segments.
    """
    vectors = VectorAssembler(
        inputCols=list(_SCALED_COLUMNS), outputCol="features"
    ).transform(distinct_points)
    for seed in range(RANDOM_STARTS):
        kmeans = KMeans(
            k=n_clusters, seed=seed, maxIter=100, tol=0.005, weightCol="count"
        )
        yield [centroid.tolist() for centroid in kmeans.fit(vectors).clusterCenters()]
    yield sorted(segment.mean for segment in segments)


def _run_lloyd_iterations(
    points: DataFrame, centroids: list[list[float]], n_clusters: int
) -> tuple[DataFrame, list[Row]]:
    """Run Lloyd's algorithm until it converges with no empty clusters, reseeding empty ones at the farthest point."""
    for _ in range(_MOST_STEPS):
        if len(centroids) < n_clusters:
            farthest = F.max(
                struct(
                    _find_nearest_centroid(centroids)["distance"],
                    array(*_SCALED_COLUMNS).alias("point"),
                )
            )
            centroids = [*centroids, points.select(farthest["point"]).first()[0]]
            continue
        labelled_df = points.withColumn(
            "label", _find_nearest_centroid(centroids)["label"]
        )
        clusters = sorted(_summarize_clusters(labelled_df, "label"))
        centroids = [cluster.mean for cluster in clusters]
        misassigned_rate = avg(
            (_find_nearest_centroid(centroids)["label"] != col("label")).cast("int")
        )
        if (
            len(clusters) == n_clusters
            and labelled_df.select(misassigned_rate).first()[0]
            <= MAX_MISASSIGNED_FRACTION
        ):
            return labelled_df, clusters
    raise ClusteringConvergenceError(
        f"The clusters still move after {_MOST_STEPS} steps."
    )


def _find_nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and that centroid's index as `label`."""

    def build_candidate(label: int) -> Column:
        distance = sum(
            (col(name) - coord) ** 2
            for name, coord in zip(_SCALED_COLUMNS, centroids[label])
        )
        return struct(distance.alias("distance"), lit(label).alias("label"))

    return array_min(array(*map(build_candidate, range(len(centroids)))))


def _summarize_clusters(points: DataFrame, label_col: str) -> list[Row]:
    """Collect the size, centroid and sum of squared distances per cluster or segment. Assumes few distinct labels."""
    return (
        points.groupBy(col(label_col).alias("label"))
        .agg(
            count("*").alias("customers"),
            array(*map(avg, _SCALED_COLUMNS)).alias("mean"),
            (count("*") * sum(map(var_pop, _SCALED_COLUMNS))).alias("squared_distance"),
        )
        .collect()
    )


def _compute_inertia(clusters: Sequence[Row]) -> float:
    return sum(cluster.squared_distance for cluster in clusters)
