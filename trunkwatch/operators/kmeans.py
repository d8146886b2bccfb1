"""Deterministic k-means that runs to convergence and gives the same clusters regardless of partitioning.

MLlib's initialization depends on the partitioning and can leave clusters empty. Here each iteration is one
Spark aggregation, and only the k centroids are collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    count,
    lit,
    log,
    pmod,
    posexplode,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from trunkwatch.operators.hot_keys import collection_literal

Centroids = list[list[float]]


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the ``squared`` distance from ``vector`` to the nearest centroid, and that centroid's index, ``group``."""

    def distance_to(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("vector", centroid, lambda x, y: (x - y) * (x - y))
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(squared_distance.alias("squared"), index.alias("group"))

    return array_min(
        transform(collection_literal(centroids, "array<array<double>>"), distance_to)
    )


def _init_centroids(
    points: DataFrame, id_col: str, centroids: Centroids, k: int
) -> Centroids:
    """Add centroids using k-means++ with hash-based sampling until there are k or no distinct points remain."""
    while len(centroids) < k:
        uniform = (
            pmod(xxhash64(id_col, lit(len(centroids))), lit(2**30)) + 0.5
        ) / 2**30
        weight = col("seed_weight") * (
            _nearest_centroid(centroids)["squared"] if centroids else 1.0
        )
        sampled_point = (
            points.filter(weight > 0).orderBy(weight / log(uniform), id_col).first()
        )
        if sampled_point is None:
            break
        centroids = [*centroids, sampled_point["vector"]]
    return centroids


def _compute_cluster_means(
    points: DataFrame, id_col: str, centroids: Centroids
) -> dict[str, list[float]]:
    """Return each non-empty cluster's mean, keyed by its smallest ID. Decimal sums make it independent of row order."""
    coordinates = points.withColumn(
        "group", _nearest_centroid(centroids)["group"]
    ).select("group", id_col, posexplode("vector").alias("axis", "value"))
    mean = F.sum(col("value").cast("decimal(28,16)")).cast("double") / count("*")
    means: dict[str, list[float]] = {}
    for _, _, min_id, value in sorted(
        coordinates.groupBy("group", "axis").agg(F.min(id_col), mean).collect()
    ):
        means.setdefault(min_id, []).append(value)
    return means


def cluster(points: DataFrame, id_col: str, k: int) -> DataFrame:
    """Cluster points by ``vector``, adding ``cluster`` and the ``distance`` to its centroid.

    Each cluster is labelled with its smallest ``id_col`` value. ``seed_weight`` must be positive, and points
    with a higher weight are more likely to be chosen as initial centroids.
    """
    history: list[Centroids] = []
    centroids = _init_centroids(points, id_col, [], k)
    while centroids not in history:
        history.append(centroids)
        means = _compute_cluster_means(points, id_col, centroids)
        centroids = _init_centroids(
            points, id_col, list(means.values()), len(centroids)
        )
    nearest = _nearest_centroid(list(means.values()))
    labels = collection_literal(list(means), "array<string>")
    return points.withColumns(
        {"cluster": labels[nearest["group"]], "distance": sqrt(nearest["squared"])}
    )
