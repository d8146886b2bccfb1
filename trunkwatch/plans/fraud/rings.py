"""Fraud ring detection using call graph analysis and callee set similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from trunkwatch.functions import phone
from trunkwatch.operators import graph
from trunkwatch.operators.call_records import get_latest_verdicts
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import materialize
from trunkwatch.operators.similar_sets import find_similar_sets
from trunkwatch.sources.tables import CALL_EVENTS, CALLER_REVIEWS

_MIN_CALLS_PER_EDGE = 3
_MAX_HOPS = 3
_MIN_SHARED_VICTIMS = 3
_MIN_VICTIM_SIMILARITY = Fraction(1, 5)


def calling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components over edges with at least three calls, labeling each by its smallest address."""
    edges = materialize(
        graph.build_call_graph(CALL_EVENTS.read(spark, data_dir), _MIN_CALLS_PER_EDGE)
    )
    members = materialize(graph.connected_components(edges))
    clusters = members.groupBy("component").agg(
        F.min("address").alias("cluster"), count("*").alias("cluster_size")
    )
    labeled_members = SkewSafeLookup(clusters, ["component"]).join(
        members, spread_by="address"
    )
    return labeled_members.select("address", "cluster", "cluster_size", "links")


def fraud_contact_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numbers within three hops of a confirmed fraud number, as potential victims or accomplices."""
    edges = materialize(graph.build_call_graph(CALL_EVENTS.read(spark, data_dir)))
    seeds = get_latest_verdicts(CALLER_REVIEWS.read(spark, data_dir)).filter("is_fraud")
    return graph.find_nearest_seeds(edges, seeds, _MAX_HOPS)


def shared_victim_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of foreign numbers with at least three shared domestic callees and a Jaccard similarity of at least 0.2.

    This detects robocallers that spread one victim list over several numbers to stay below volume thresholds.
    The ``direction`` column, call times and repeat calls are ignored. ``address_a`` is the smaller address.
    """
    calls = CALL_EVENTS.read(spark, data_dir).filter(
        phone.is_foreign("from_address") & phone.is_home("to_address")
    )
    pairs = find_similar_sets(
        calls, "from_address", "to_address", _MIN_VICTIM_SIMILARITY, _MIN_SHARED_VICTIMS
    )
    return pairs.toDF(
        "address_a", "address_b", "callees_a", "callees_b", "shared", "similarity"
    )
