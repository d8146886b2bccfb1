"""Tiled pairwise comparison within arbitrarily large groups, and clustering of the resulting edges.

A *node* is the fingerprint of a distinct text or vector. Pairs are never materialized as rows: each tile
compares two bounded blocks with a matrix product and emits only enough edges to connect its matches.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from trunkwatch.operators.graph import connected_components
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import materialize


def partition_into_tiles(members_df: DataFrame) -> DataFrame:
    """Replicate rows across tiles so that each probe is compared with its entire group.

    The input has columns ``group``, ``node``, ``is_probe`` and ``load``. Within a group, probes and
    non-probes are hashed separately into blocks with a total load of about 1. Every pair of blocks with
    at least one probe block forms a ``tile``, so each pair involving a probe is compared exactly once.
    """
    is_probe = col("is_probe")
    probe_blocks = col("probe_blocks")
    other_blocks = col("other_blocks")
    group_sizes_df = members_df.groupBy("group").agg(
        ceil(F.sum(when(is_probe, col("load")).otherwise(0))).alias("probe_blocks"),
        ceil(F.sum(when(is_probe, 0).otherwise(col("load")))).alias("other_blocks"),
        count("*").alias("members"),
    )
    block_count_lookup = SkewSafeLookup(
        group_sizes_df.filter((col("members") > 1) & (probe_blocks > 0)).drop(
            "members"
        ),
        ["group"],
    )
    node_hash = xxhash64("node")
    block = col("block")
    partner = col("partner")
    tile = struct(
        "group",
        least(block, partner).alias("low"),
        greatest(block, partner).alias("high"),
    )
    return (
        block_count_lookup.join(members_df, spread_by="node")
        .withColumn(
            "block",
            when(is_probe, pmod(node_hash, probe_blocks)).otherwise(
                probe_blocks + pmod(node_hash, other_blocks)
            ),
        )
        .withColumn(
            "partner",
            explode(
                sequence(
                    lit(0), probe_blocks + when(is_probe, other_blocks).otherwise(0) - 1
                )
            ),
        )
        .withColumns(
            {"tile": tile, "is_row": block <= partner, "is_column": block >= partner}
        )
        .drop("is_probe", "load", "probe_blocks", "other_blocks", "block", "partner")
    )


def compare_tiles(
    tiles_df: DataFrame,
    compare_fn: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``compare_fn`` with each tile's members, row indices and column indices (identical on diagonal tiles)."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare_fn(
            tile,
            *(
                np.flatnonzero(tile[side].to_numpy())
                for side in ("is_row", "is_column")
            ),
        )

    return tiles_df.groupBy("tile").applyInArrow(compare_tile, schema)


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in a (``node``, ``root``) edge list, ignoring self-loops."""
    non_loop_edges_df = edges_df.filter(col("node") != col("root"))
    symmetric_edges_df = non_loop_edges_df.select(
        stack(lit(2), "node", "root", "root", "node").alias("address", "neighbour")
    )
    return connected_components(symmetric_edges_df).select(
        col("address").alias("node"), "component"
    )


def build_duplicate_clusters(
    nodes_df: DataFrame, components_df: DataFrame
) -> SkewSafeLookup:
    """Build a lookup of the nodes in multi-row clusters, from ``node``, ``first_id``, ``copies`` and the components.

    Each node maps to its cluster's ``class_id`` (the smallest id), ``class_size`` (the row count) and
    ``keeper`` (the node with the smallest id, with ties broken by the smallest node).
    """
    clustered_df = nodes_df.select("node", "first_id", "copies").join(
        components_df, "node", "left"
    )
    clustered_df = clustered_df.filter(
        col("component").isNotNull() | (col("copies") > 1)
    )
    clustered_df = materialize(
        clustered_df.withColumn("component", coalesce("component", "node"))
    )
    clusters_df = clustered_df.groupBy("component").agg(
        F.min("first_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min(struct(col("first_id").isNull(), "first_id", "node"))["node"].alias(
            "keeper"
        ),
    )
    members_df = SkewSafeLookup(clusters_df, ["component"]).join(
        clustered_df, spread_by="node"
    )
    return SkewSafeLookup(
        members_df.select("node", "class_id", "class_size", "keeper"), ["node"]
    )
