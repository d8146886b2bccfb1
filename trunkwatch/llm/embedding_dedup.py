"""Near-duplicate embedding detection within spherical k-means cells (based on SemDeDup, Abbas et al., 2023).

Two measures reduce missed pairs at cell boundaries. Each vector is assigned to several of its nearest cells,
and a pair is counted only in the first cell it shares. Nearly identical centroids are also merged, so that a
large cluster of near-duplicates, which attracts many centroids, is not split across cells.

Such clusters also skip pairwise comparison. Vectors within half the threshold angle of a centroid form its
*core*. By the triangle inequality they all match each other, so their edges are counted directly.
"""

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    lit,
    max_by,
    size,
    struct,
    to_json,
    when,
)

from trunkwatch.llm.arrays import to_list_array, to_matrix, from_list_array
from trunkwatch.llm.fitting import sum_by_index
from trunkwatch.llm.frames import add_computed_columns, bounded_sample, fingerprint
from trunkwatch.llm.linking import (
    compare_tiles,
    find_connected_components,
    partition_into_tiles,
    build_duplicate_clusters,
    find_component_roots,
)
from trunkwatch.llm.vectors import is_finite
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import materialize, materialize_with_metrics

_KMEANS_ITERATIONS = 6
_SAMPLES_PER_CELL = 8
_ROWS_PER_BATCH = 512
_NO_CORE = -1
_ROUNDING_MARGIN = 1e-9


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the non-zero rows. Scaling by a power of two first prevents overflow and underflow."""
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, sorted by index."""
    batches = (
        points[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(points), _ROWS_PER_BATCH)
    )
    return np.concatenate(
        [np.sort(np.argpartition(batch @ centroids.T, -k)[:, -k:]) for batch in batches]
    )


def fit_centroids(sample: pa.Array, num_cells: int, max_cosine: float) -> np.ndarray:
    """Fit up to ``num_cells`` unit centroids with spherical k-means, with pairwise cosine at most ``max_cosine``."""
    if len(sample) == 0:
        return np.ones((1, 1))
    points = _normalize_rows(
        to_matrix(sample, np.bincount(from_list_array(sample)[1]).argmax())
    )
    centroids = points[:num_cells]
    for _ in range(_KMEANS_ITERATIONS):
        used_cells, assignments = np.unique(
            _find_nearest_centroids(points, centroids, 1)[:, 0], return_inverse=True
        )
        centroids = _normalize_rows(
            sum_by_index(assignments, points.T, len(used_cells))
        )
        keep_mask = np.ones(len(centroids), bool)
        for i, centroid in enumerate(centroids):
            if keep_mask[i]:
                keep_mask[i + 1 :] &= centroids[i + 1 :] @ centroid <= max_cosine
        centroids = centroids[keep_mask]
    return centroids


def _assign_cells_and_cores(
    nodes_df: DataFrame, centroids: np.ndarray, probes: int, threshold: float
) -> DataFrame:
    """Add each vector's nearest ``cells`` and the ``core`` it belongs to, if any."""
    core_cosine = sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN

    def assign_batch(vectors: pa.Array) -> list:
        points = _normalize_rows(to_matrix(vectors, centroids.shape[1]))
        cells = _find_nearest_centroids(points, centroids, probes)
        cosines = np.einsum("ij,ikj->ik", points, centroids[cells])
        in_core = (cosines.max(1) >= core_cosine) & (
            from_list_array(vectors)[1] == centroids.shape[1]
        )
        cores = np.where(
            in_core, cells[np.arange(len(cells)), cosines.argmax(1)], _NO_CORE
        )
        return [to_list_array(cells.ravel(), np.full(len(cells), probes)), cores]

    return add_computed_columns(
        nodes_df, col("vector"), assign_batch, "cells array<int>, core int"
    )


def _find_edges_in_cores(indexed_df: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a core, with the core's ``root`` and its matching row count (``links``)."""
    members_df = indexed_df.filter(col("core") != _NO_CORE).select(
        "core", "node", "copies"
    )
    cores_df = members_df.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    joined_df = SkewSafeLookup(cores_df, ["core"]).join(members_df, spread_by="node")
    return joined_df.select(
        "node", "root", (col("rows") - col("copies")).alias("links")
    ).filter(col("links") > 0)


def _find_edges_in_cells(
    indexed_df: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return ``node``, ``root`` and ``links`` per tile for the pairs that do not share a core.

    Members of a cell's largest core do not need to be compared with each other.
    """

    def compare_tile(tile: pa.Table, rows: np.ndarray, columns: np.ndarray) -> pa.Table:
        group = tile["group"][0].as_py()
        copies = tile["copies"].to_numpy()
        cores = tile["core"].to_numpy()
        points = _normalize_rows(to_matrix(tile["vector"], group["width"]))
        row, column = np.nonzero(points[rows] @ points[columns].T >= threshold)
        src, dst = rows[row], columns[column]
        keep_mask = (src < dst) | ~tile["is_row"].to_numpy()[dst]
        keep_mask &= (cores[src] != cores[dst]) | (cores[src] == _NO_CORE)
        cells = from_list_array(tile["cells"])[0].reshape(len(tile), -1).T
        for earlier_cells in np.where(cells < group["cell"], cells, -1):
            keep_mask &= (earlier_cells[src] != cells.take(dst, 1)).all(0)
        src, dst = src[keep_mask], dst[keep_mask]
        degrees = np.bincount(
            np.append(src, dst), copies[np.append(dst, src)], len(tile)
        ).astype(np.int64)
        roots = tile["node"].take(find_component_roots(len(tile), src, dst))
        return pa.table({"node": tile["node"], "root": roots, "links": degrees}).filter(
            degrees > 0
        )

    core = col("core")
    members_df = indexed_df.withColumn("cell", explode("cells"))
    core_sizes_df = members_df.filter(core != _NO_CORE).groupBy("cell", "core").count()
    largest_cores = SkewSafeLookup(
        core_sizes_df.groupBy("cell").agg(max_by(core, "count").alias("largest_core")),
        ["cell"],
    )
    tiling_columns = {
        "group": struct(size("vector").alias("width"), "cell"),
        "is_probe": ~core.eqNullSafe(col("largest_core")),
        "load": lit(1 / block_size),
    }
    tiles_df = partition_into_tiles(
        largest_cores.join(members_df, spread_by="node", how="left").withColumns(
            tiling_columns
        )
    )
    return compare_tiles(
        tiles_df.drop("cell", "largest_core"),
        compare_tile,
        "node binary, root binary, links long",
    )


def find_near_duplicate_vectors(
    rows: DataFrame,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    probes: int = 4,
    sample_size: int = 2**15,
    block_size: int = 1024,
) -> DataFrame:
    """Cluster vectors with double-precision cosine similarity of at least ``threshold`` and mark one per cluster.

    For each input row, returns its id, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether it has that id).
    Pairs below the threshold never match; a pair above it is missed only if the two vectors share none of
    their ``probes`` cells. Centroids are fitted on at most ``sample_size`` vectors, and every row is indexed.
    The number of centroids grows with the square root of the row count, up to an eighth of the sample size.
    Cells of any size are compared in blocks of about ``block_size``, and identical vectors are compared once.

    Vectors that are null, empty or zero, or have a null or non-finite component, match nothing. Vectors of
    different dimensions never match. Duplicate rows match each other and are all kept if they have the
    minimum id. A row with a null id is kept only if every id in its component is null. Other columns are
    ignored, and an empty input returns no rows.
    """
    values = col(vector_col).cast("array<double>")
    node_key = when(
        is_finite(values) & exists(values, lambda value: value != 0),
        fingerprint(to_json(vector_col)),
    )
    members_df = materialize(
        rows.select(
            col(id_col).alias("id"),
            node_key.alias("node"),
            col(vector_col).alias("vector"),
        )
    )
    distinct_df = (
        members_df.filter(col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.min("id").alias("first_id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    nodes_df, metrics = materialize_with_metrics(distinct_df, rows=count("*"))

    # This number of cells balances the cost of cell assignment against the cost of pairwise comparison.
    num_cells = max(
        1,
        min(
            ceil(probes * sqrt(metrics["rows"] / 2)),
            min(sample_size, metrics["rows"]) // _SAMPLES_PER_CELL,
        ),
    )
    centroids = fit_centroids(
        bounded_sample(nodes_df, col("vector"), sample_size),
        num_cells,
        max_cosine=threshold**2,
    )
    indexed_df = materialize(
        _assign_cells_and_cores(
            nodes_df.drop("first_id"), centroids, min(probes, len(centroids)), threshold
        )
    )
    edges_df = materialize(
        _find_edges_in_cells(indexed_df, threshold, block_size).unionByName(
            _find_edges_in_cores(indexed_df)
        )
    )

    exact_matches_df = nodes_df.select(
        "node", (col("copies") - 1).alias("links")
    ).filter(col("links") > 0)
    degrees_df = (
        edges_df.drop("root")
        .unionByName(exact_matches_df)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    cluster_lookup = SkewSafeLookup(
        build_duplicate_clusters(
            nodes_df, find_connected_components(edges_df)
        ).table.join(degrees_df, "node"),
        ["node"],
    )
    component_id = coalesce("class_id", "id")
    return cluster_lookup.join(
        members_df.drop("vector"), spread_by="id", how="left"
    ).select(
        col("id").alias(id_col),
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )
