"""Exact maximum inner product search (MIPS), using dual-tree search on pairs of query and data blocks."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from trunkwatch.llm.arrays import to_matrix, from_list_array
from trunkwatch.llm.cover_tree import CoverTree, DualTreeSearch
from trunkwatch.llm.vectors import is_finite, quantise
from trunkwatch.session import get_parallelism

_MATCH_COLUMNS = ["query_id", "query_key", "vec_id", "score"]


def _search_tile(
    queries: pa.Table, data: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if len(queries) == 0 or len(data) == 0:
        return pa.table([np.zeros(0, np.int64)] * len(_MATCH_COLUMNS), _MATCH_COLUMNS)
    data = data.sort_by("id")
    query_ids = queries["id"].to_numpy()
    data_ids = data["id"].to_numpy()
    labels = (
        (query_ids, data_ids)
        if skip_own_id
        else (np.zeros_like(query_ids), np.ones_like(data_ids))
    )
    max_dim = max(
        from_list_array(table["vector"])[1].max() for table in (queries, data)
    )
    query_tree, data_tree = (
        CoverTree(to_matrix(table["vector"], max_dim)) for table in (queries, data)
    )
    query_indices, data_indices, scores = DualTreeSearch(
        query_tree, labels[0], data_tree, labels[1], k
    ).run()
    return pa.table(
        [
            query_ids[query_indices],
            queries["key"].take(query_indices),
            data_ids[data_indices],
            scores,
        ],
        _MATCH_COLUMNS,
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    scale: float = 256,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_size: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top matches in ``data`` per query: ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    Each component x is quantised to floor(scale * x) and the score is the exact integer inner product, so
    results are identical on any hardware. Both inputs are hash-partitioned into blocks of about ``block_size``
    rows. Each pair of blocks is searched separately and emits at most ``k`` rows per query; nothing is broadcast.

    Ties are broken by the smaller id. With ``skip_own_id``, rows with the same id as the query are excluded.
    Rows are dropped if their id or vector is null, or if any component is null or non-finite after scaling.
    Shorter vectors are zero-padded, and scores that overflow are clamped to the 64-bit range.
    Duplicate data rows are separate candidates, while duplicate queries are deduplicated. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def prepare_vectors(df: DataFrame) -> DataFrame:
        quantised_df = df.select(
            col(id_col).cast("long").alias("id"),
            quantise(col(vector_col), scale).alias("vector"),
        )
        valid_df = quantised_df.filter(col("id").isNotNull() & is_finite(col("vector")))
        return valid_df.withColumn("key", xxhash64("id", "vector"))

    inputs = {"query_block": queries, "data_block": data}
    block_counts = {
        block_col: ceil(df.count() / block_size) or 1
        for block_col, df in inputs.items()
    }

    def partition_into_tiles(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        blocked_df = df.withColumn(
            block_col, pmod("key", lit(block_counts[block_col])).cast("int")
        )
        replicated_df = blocked_df.withColumn(
            other_block_col,
            explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))),
        )
        return replicated_df.repartition(
            get_parallelism(df.sparkSession), *block_counts
        )

    def search(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, data_block, k, skip_own_id)

    query_tiles = partition_into_tiles(
        prepare_vectors(queries).distinct(), "query_block", "data_block"
    ).groupBy(*block_counts)
    data_tiles = partition_into_tiles(
        prepare_vectors(data), "data_block", "query_block"
    ).groupBy(*block_counts)
    matches_df = query_tiles.cogroup(data_tiles).applyInArrow(
        search, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    )
    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        desc("score"), "vec_id"
    )
    ranked_df = matches_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
