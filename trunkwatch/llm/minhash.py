"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Signatures use improved consistent weighted sampling (Ioffe, 2010), where the collision probability of two
texts equals their weighted Jaccard similarity. Texts that match on an entire band of samples share an LSH
bucket, and are linked only if their exact similarity meets the threshold.

Candidate pairs are never enumerated. A bucket's members are first compared with a single pivot, which connects
a cluster of near-duplicates in linear time. Members outside the bucket's largest cluster are then compared with
all the others, so the clusters include every match that verifying all pairs in every bucket would find.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    struct,
)

from trunkwatch.llm.arrays import (
    to_list_array,
    from_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
    concat_ranges,
)
from trunkwatch.llm.frames import fingerprint, sanitize_text
from trunkwatch.llm.linking import (
    compare_tiles,
    find_connected_components,
    partition_into_tiles,
    build_duplicate_clusters,
    find_component_roots,
)
from trunkwatch.llm.shingle_weights import IDF_UNIT, build_shared_shingle_vectors
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import materialize, materialize_with_metrics

_SHINGLES_AT_ONCE = 256
_BLOCK_TEXTS = 512
_BLOCK_WEIGHT = 2**19 * IDF_UNIT
# Batch size for which weights of at most 2 * IDF_UNIT sum exactly in float32.
_COLUMNS_AT_ONCE = 2**22 // IDF_UNIT


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate matching parameters. The default bands miss 1 in 14,000 pairs at a similarity of exactly 0.8."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")


def _bits_to_uniforms(bits: np.ndarray, count: int) -> list[np.ndarray]:
    """Derive ``count`` (at most three) independent uniform values in (0, 1) from each random 64-bit integer."""
    bit_fields = ((bits >> 21 * i).astype(np.int32) & 2**21 - 1 for i in range(count))
    return [(field.astype(np.float32) + 0.5) * 2.0**-21 for field in bit_fields]


def compute_weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Return ``count`` consistent samples of a weighted set, each a hash of an element and its quantized log weight."""
    seeds = mix64(np.arange(1, count + 1, dtype=np.uint64))[:, None]
    sample_idx = np.arange(count)
    min_costs = np.full(count, np.inf)
    signature = np.zeros(count, np.uint64)
    for start in range(0, len(elements), _SHINGLES_AT_ONCE):
        batch = slice(start, start + _SHINGLES_AT_ONCE)
        bits = mix64(elements[batch] ^ seeds)
        u1, u2, beta, u3, u4 = *_bits_to_uniforms(bits, 3), *_bits_to_uniforms(
            mix64(bits), 2
        )
        rate, scale = -np.log(u1 * u2), -np.log(u3 * u4)
        step = np.floor(np.log(weights[batch]).astype(np.float32) / rate + beta)
        costs = np.log(scale) - rate * (step - beta + 1)
        min_idx = sample_idx, costs.argmin(1)
        signature = np.where(
            costs[min_idx] < min_costs,
            bits[min_idx] + step[min_idx].astype(np.int64).view(np.uint64),
            signature,
        )
        min_costs = np.minimum(min_costs, costs[min_idx])
    return mix64(signature)


def _compute_band_hashes(vectors: pa.Table, rule: MinHashConfig) -> pa.Array:
    """Compute each text's LSH bucket per band. Shingles unique to a text are sampled as a single element."""
    shingles, lengths = from_list_array(vectors["shingles"])
    # Drop the low bits of each shingle id, which depend on how many tasks counted it.
    elements = shingles.view(np.uint64) >> 16
    weights = from_list_array(vectors["tf"])[0] * from_list_array(vectors["idf"])[0]
    unshared_weights = vectors["total"].to_numpy() - vectors["shared"].to_numpy()
    offsets = lengths_to_offsets(lengths)
    buckets = np.empty((len(vectors), rule.bands), np.uint64)
    for i, node in enumerate(vectors["node"].to_pylist()):
        doc_slice = slice(offsets[i], offsets[i + 1])
        doc_elements = np.append(elements[doc_slice], np.frombuffer(node, np.uint64, 1))
        doc_weights = np.append(weights[doc_slice], unshared_weights[i])
        signature = compute_weighted_minhash(
            doc_elements[doc_weights > 0],
            doc_weights[doc_weights > 0],
            rule.bands * rule.band_samples,
        )
        buckets[i] = signature.reshape(rule.bands, -1).sum(1)
    return to_list_array(buckets.view(np.int64).ravel(), [rule.bands] * len(vectors))


def _compute_weighted_intersections(
    tile: pa.Table, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the weighted intersection (sum of minimum weights) for every row-column pair in a tile.

    Treating each occurrence of a shingle as a separate element turns the sum of minima into a matrix
    product, restricted to the elements shared by at least one row and one column.
    """
    (shingles, lengths), tf = (
        from_list_array(tile["shingles"]),
        from_list_array(tile["tf"])[0],
    )
    occurrences = np.repeat(shingles.view(np.uint64), tf) ^ mix64(
        concat_ranges(np.zeros_like(tf), tf).view(np.uint64)
    )
    order = np.argsort(occurrences)
    doc_idx, weights = (
        lengths_to_segment_ids(segment_sums(tf, lengths))[order],
        np.repeat(from_list_array(tile["idf"])[0], tf)[order],
    )
    doc_freqs = np.unique(occurrences[order], return_counts=True)[1]
    in_rows, in_columns = (
        segment_sums(tile[side].to_numpy()[doc_idx], doc_freqs) > 0
        for side in ("is_row", "is_column")
    )
    is_shared = in_rows & in_columns & (doc_freqs > 1)

    doc_idx, weights = (
        values[np.repeat(is_shared, doc_freqs)] for values in (doc_idx, weights)
    )
    element_idx = lengths_to_segment_ids(doc_freqs[is_shared])
    offsets = lengths_to_offsets(doc_freqs[is_shared])
    intersections = np.zeros((len(rows), len(columns)))
    for start in range(0, len(offsets) - 1, _COLUMNS_AT_ONCE):
        end = min(start + _COLUMNS_AT_ONCE, len(offsets) - 1)
        batch = slice(offsets[start], offsets[end])
        matrix = np.zeros((len(tile), end - start), np.float32)
        matrix[doc_idx[batch], element_idx[batch] - start] = weights[batch]
        intersections += matrix[rows] @ np.sign(matrix[columns]).T
    return intersections


def _verify_candidates(
    candidates_df: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return (``node``, ``root``) edges connecting each probe to all group members that meet the threshold."""

    def compare_tile(tile: pa.Table, rows: np.ndarray, columns: np.ndarray) -> pa.Table:
        intersections = _compute_weighted_intersections(tile, rows, columns)
        totals = tile["total"].to_numpy()
        row_idx, col_idx = np.nonzero(
            intersections / (totals[rows, None] + totals[columns] - intersections)
            >= threshold
        )
        roots = find_component_roots(len(tile), rows[row_idx], columns[col_idx])
        return pa.table(
            {"node": tile["node"], "root": tile["node"].take(roots)}
        ).filter(roots != np.arange(len(tile)))

    tile_assignments_df = partition_into_tiles(
        materialize(
            candidates_df.select("group", "node", "is_probe", "load").distinct()
        )
    )
    tiles_df = tile_assignments_df.drop("group").join(
        vectors.drop("buckets", "shared"), "node"
    )
    return materialize(
        compare_tiles(tiles_df, compare_tile, "node binary, root binary")
    )


def _find_similar_components(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the ``node`` and ``component`` of every text with at least one near-duplicate."""
    load = greatest(
        lit(1 / _BLOCK_TEXTS), least(col("shared") / _BLOCK_WEIGHT, lit(1.0))
    )
    texts_df = vectors.select(
        "node",
        "buckets",
        load.alias("load"),
        (col("shared") / col("total")).alias("share"),
    )

    def explode_buckets(rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", explode("buckets")).drop("buckets")

    def select_top_per_bucket(
        rows: DataFrame, rank_col: str, value_col: str
    ) -> SkewSafeLookup:
        """Map each multi-row bucket to its top-ranked ``value_col``, which becomes the comparison ``group``."""
        top_df = rows.groupBy("bucket").agg(
            F.max(struct(rank_col, value_col))[value_col].alias("group"),
            F.count("*").alias("rows"),
        )
        return SkewSafeLookup(top_df.filter(col("rows") > 1).drop("rows"), ["bucket"])

    # The text with the least unique content is the likeliest original, and is the pivot in most of its cluster's buckets.
    pivot_lookup = select_top_per_bucket(explode_buckets(texts_df), "share", "node")
    pivot_candidates_df = pivot_lookup.join(
        explode_buckets(texts_df), spread_by="node"
    ).withColumn("is_probe", col("node") == col("group"))
    pivot_edges_df = _verify_candidates(pivot_candidates_df, vectors, threshold)

    clustered_df = texts_df.join(
        find_connected_components(pivot_edges_df), "node", "left"
    ).withColumn("component", coalesce("component", "node"))
    non_pivots_df = (
        pivot_lookup.join(explode_buckets(materialize(clustered_df)), "node")
        .filter(col("node") != col("group"))
        .drop("group")
    )
    # Group buckets by their largest cluster to avoid repeating the same comparisons for every band.
    largest_cluster_lookup = select_top_per_bucket(
        non_pivots_df.groupBy("bucket", "component").count(), "count", "component"
    )
    remaining_candidates_df = largest_cluster_lookup.join(
        non_pivots_df, spread_by="node"
    ).withColumn("is_probe", col("component") != col("group"))
    return find_connected_components(
        pivot_edges_df.unionByName(
            _verify_candidates(remaining_candidates_df, vectors, threshold)
        )
    )


def _deduplicate_by_node(
    rows: DataFrame, duplicate_lookup: SkewSafeLookup, keep_condition: Column
) -> DataFrame:
    """Keep rows not in ``duplicate_lookup``, plus each duplicate node's smallest-id row if it meets ``keep_condition``.

    If the lookup can be broadcast, only the duplicate rows are shuffled. Otherwise all rows are shuffled once.
    """
    if not duplicate_lookup.is_small:
        first_row = min_by(
            struct(*rows.drop("node").columns), struct(col("id").isNull(), "id")
        )
        first_rows_df = (
            rows.groupBy("node").agg(first_row.alias("first")).select("node", "first.*")
        )
        return first_rows_df.join(duplicate_lookup.table, "node", "left").filter(
            col("class_size").isNull() | keep_condition
        )
    joined_df = duplicate_lookup.join(rows, spread_by="id", how="left")
    representatives_df = joined_df.filter(
        col("class_size").isNotNull() & keep_condition
    ).dropDuplicates(["node"])
    return joined_df.filter(col("class_size").isNull()).unionByName(representatives_df)


def _select_id_and_fingerprint(
    rows: DataFrame, doc_id: str, text: str, *extra_cols: Column
) -> DataFrame:
    return rows.select(
        col(doc_id).alias("id"),
        fingerprint(sanitize_text(text)).alias("node"),
        *extra_cols
    )


def _cluster_documents(
    rows: DataFrame, doc_id: str, text: str, rule: MinHashConfig
) -> tuple[DataFrame, SkewSafeLookup]:
    """Return each row's ``id`` and ``node``, and a lookup of multi-row clusters. Exact duplicates are shingled once."""
    fingerprints_df = materialize(
        _select_id_and_fingerprint(
            rows, doc_id, text, octet_length(text).alias("bytes")
        )
    )
    node_stats_df = fingerprints_df.groupBy("node").agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        F.max("bytes").alias("bytes"),
    )
    nodes_df, metrics = materialize_with_metrics(
        node_stats_df, texts=F.count("*"), bytes=F.sum("bytes")
    )
    exact_duplicates_df = nodes_df.filter(col("copies") > 1).select(
        "node", "first_id", col("copies").alias("class_size")
    )
    texts_df = _select_id_and_fingerprint(
        rows, doc_id, text, sanitize_text(text).alias("text")
    )
    distinct_df = _deduplicate_by_node(
        texts_df,
        SkewSafeLookup(exact_duplicates_df, ["node"]),
        col("id").eqNullSafe(col("first_id")),
    )
    sketch_fn = partial(_compute_band_hashes, rule=rule)
    vectors = build_shared_shingle_vectors(
        distinct_df,
        metrics["texts"],
        metrics["bytes"],
        rule.shingle_words,
        rule.threshold,
        sketch_fn,
    )
    components_df = _find_similar_components(
        materialize(vectors.withColumnRenamed("sketch", "buckets")), rule.threshold
    )
    return fingerprints_df, build_duplicate_clusters(nodes_df, components_df)


def find_near_duplicate_clusters(
    rows: DataFrame,
    rule: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``class_id`` (the smallest id transitively linked to it), ``class_size`` and ``kept``.

    Full texts are compared, and words are case-insensitive runs of letters and digits. A text shorter than
    the shingle size forms a single shingle. Identical texts always share a cluster and count once towards
    document frequencies. Null texts are treated as empty, and a text without words matches only its exact
    duplicates. The threshold is inclusive. ``kept`` is true when the id equals ``class_id``, so all rows
    sharing that id are kept, and a row with a null id is kept only if every id in its cluster is null.
    Other columns are ignored, and an empty input returns no rows.
    """
    fingerprints_df, cluster_lookup = _cluster_documents(rows, doc_id, text, rule)
    class_id = coalesce("class_id", "id")
    return cluster_lookup.join(fingerprints_df, spread_by="id", how="left").select(
        col("id").alias(doc_id),
        class_id.alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        class_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    rows: DataFrame,
    rule: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one full row per :func:`find_near_duplicate_clusters` cluster: the one with the smallest id.

    If several rows share that id, one of those with the smallest text fingerprint is kept.
    """
    _, cluster_lookup = _cluster_documents(rows, doc_id, text, rule)
    is_representative = (col("node") == col("keeper")) & col("id").eqNullSafe(
        col("class_id")
    )
    return _deduplicate_by_node(
        _select_id_and_fingerprint(rows, doc_id, text, struct("*").alias("row")),
        cluster_lookup,
        is_representative,
    ).select("row.*")
