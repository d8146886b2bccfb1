"""Call graph algorithms. Each edge is stored as two ``address``, ``neighbour`` rows, one per direction.

The graph is heavily skewed: one gateway can be on a third of all edges. Every step is therefore either
an aggregation, which Spark partially computes before the shuffle, or a :class:`SkewSafeLookup` join.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from trunkwatch.functions import phone
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import observe_counts, materialize

_MAX_BROADCAST_JUMPS = 3


def build_call_graph(calls: DataFrame, min_calls: int = 1) -> DataFrame:
    """Return edges between pairs of numbers with at least ``min_calls`` records, counting both directions."""
    caller = col("from_address")
    callee = col("to_address")
    pairs = (
        calls.filter(
            phone.is_e164_like(caller) & phone.is_e164_like(callee) & (caller != callee)
        )
        .groupBy(
            least(caller, callee).alias("one"), greatest(caller, callee).alias("other")
        )
        .count()
        .filter(col("count") >= min_calls)
    )
    return pairs.select(
        stack(lit(2), "one", "other", "other", "one").alias("address", "neighbour")
    )


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each address a ``leader``: the neighbour ranked first in this iteration's pseudo-random order.

    In odd iterations an address may be its own leader, which lets neighbours merge. In even iterations
    it may not, which contracts all the leaves of a hub into a single vertex at once.
    """

    def rank_key(col_name: str) -> Column:
        return struct(
            xxhash64(lit(iteration), col_name).alias("rank"),
            col(col_name).alias("name"),
        )

    min_neighbour = F.min(rank_key("neighbour"))
    leader = (
        least(min_neighbour, rank_key("address")) if iteration % 2 else min_neighbour
    )
    return edges.groupBy("address").agg(leader["name"].alias("leader"))


def _replace_with_leaders(
    df: DataFrame, leaders: SkewSafeLookup, spread_by: str
) -> DataFrame:
    """Replace each ``address`` with its leader, following several hops when a broadcast join avoids the shuffle."""
    for _ in range(_MAX_BROADCAST_JUMPS if leaders.is_small else 1):
        joined = leaders.join(df, spread_by, how="left")
        df = joined.withColumn("address", coalesce("leader", "address")).drop("leader")
    return df


def _contract_edges(edges: DataFrame, leaders: SkewSafeLookup) -> DataFrame:
    """Return the edges between distinct leaders. Each pass relabels one endpoint and reverses the edge."""
    for _ in range(2):
        edges = (
            _replace_with_leaders(edges, leaders, "neighbour")
            .select("neighbour", "address")
            .toDF("address", "neighbour")
        )
        if not leaders.is_small:
            edges = materialize(edges.distinct())
    return edges.filter(col("address") != col("neighbour")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``address`` with its degree (``links``) and the ID of its connected ``component``.

    Uses randomised contraction from Bögeholz, Brand and Todor, "In-database connected component
    analysis" (2020): the graph shrinks by a constant factor per iteration, regardless of its diameter.
    """
    members = (
        edges.groupBy("address")
        .agg(F.count("*").alias("links"))
        .withColumn("member", col("address"))
    )
    for iteration in count():
        leaders = SkewSafeLookup(_choose_leaders(edges, iteration), ["address"])
        members = _replace_with_leaders(members, leaders, "member")
        if not leaders.is_small:
            members = materialize(members)
        contracted, observation = observe_counts(
            _contract_edges(edges, leaders), edges=True
        )
        edges = materialize(contracted)
        if observation.get["edges"] == 0:
            break
    return members.select(
        col("member").alias("address"), "links", col("address").alias("component")
    )


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame, max_hops: int) -> DataFrame:
    """Return each ``address`` within ``max_hops`` of a seed, its ``hops`` and ``nearest_seed`` (smallest on ties)."""
    visited = None
    frontier = seeds.select("address", col("address").alias("nearest_seed"))
    for hops in range(max_hops + 1):
        frontier_lookup = SkewSafeLookup(frontier, ["address"])
        newly_visited = frontier_lookup.table.select(
            "address", lit(hops).alias("hops"), "nearest_seed"
        )
        visited = (
            newly_visited if visited is None else visited.unionByName(newly_visited)
        )
        frontier = (
            frontier_lookup.join(edges, spread_by="neighbour")
            .groupBy(col("neighbour").alias("address"))
            .agg(F.min("nearest_seed").alias("nearest_seed"))
            .join(visited, "address", "anti")
        )
    return visited
