"""Tests that calling clusters match the connected components found by breadth-first search."""

from collections import Counter, defaultdict

from tests.support import assert_same_rows, make_call_rows, read_table, write_table
from trunkwatch.plans.fraud.rings import calling_clusters
from trunkwatch.sources.tables import CALL_EVENTS


def compute_reference_clusters(data_dir):
    pair_counts = Counter(
        frozenset((call["from_address"], call["to_address"]))
        for call in read_table(data_dir, CALL_EVENTS)
    )
    neighbours = defaultdict(set)
    for pair, call_count in pair_counts.items():
        if (
            call_count >= 3
            and len(pair) == 2
            and all(address and address.startswith("+") for address in pair)
        ):
            for address in pair:
                neighbours[address] |= pair - {address}
    rows, unvisited = [], set(neighbours)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            members += neighbours[member] & unvisited
            unvisited -= neighbours[member]
        cluster = {"cluster": min(members), "cluster_size": len(members)}
        rows += [
            {"address": member, **cluster, "links": len(neighbours[member])}
            for member in members
        ]
    return rows


def write_links(data_dir, edges):
    calls = [
        {"from_address": f"+{caller}", "to_address": f"+{callee}"}
        for src, dst in edges
        for caller, callee in ((src, dst), (dst, src), (src, dst))
    ]
    return write_table(data_dir, CALL_EVENTS, make_call_rows(*calls))


def test_clusters_match_breadth_first_search(spark, data_dir):
    assert_same_rows(
        calling_clusters(spark, data_dir), compute_reference_clusters(data_dir)
    )


def test_long_path_and_star_graph_each_form_one_cluster(spark, tmp_path):
    path_edges = [(node, node + 1) for node in range(2000)]
    star_edges = [(9999, leaf) for leaf in range(5000, 6000)]
    input_dir = write_links(tmp_path, path_edges + star_edges)
    expected = compute_reference_clusters(input_dir)
    assert {row["cluster_size"] for row in expected} == {2001, 1001}
    assert_same_rows(calling_clusters(spark, input_dir), expected)


def test_clusters_match_reference_without_broadcast_joins(
    spark, tmp_path, without_broadcasts
):
    input_dir = write_links(
        tmp_path,
        [
            (1, 2),
            (2, 3),
            (3, 4),
            (4, 99),
            (7, 8),
            *((99, leaf) for leaf in range(100, 300)),
        ],
    )
    assert_same_rows(
        calling_clusters(spark, input_dir), compute_reference_clusters(input_dir)
    )
