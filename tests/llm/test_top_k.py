import math

import numpy as np

from tests.support import assert_same_rows, run_sql
from trunkwatch.llm import duckdb_sql, queries
from trunkwatch.llm.cover_tree import CoverTree, DualTreeSearch
from trunkwatch.llm.top_k import top_inner_products

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(points, query_id, k):
    scores = points @ points[query_id]
    ranked = sorted(
        (-score, vec_id) for vec_id, score in enumerate(scores) if vec_id != query_id
    )
    return [
        (query_id, rank, vec_id, -score)
        for rank, (score, vec_id) in enumerate(ranked[:k], 1)
    ]


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


def test_sample_embedding_neighbours_match_reference_sql(spark, sample_dir):
    expected = run_sql(duckdb_sql.EMBEDDING_NEIGHBOURS_SQL, sample_dir)
    assert expected
    assert_same_rows(queries.embedding_neighbours(spark, sample_dir), expected)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(
        np.random.default_rng(0).integers(-99, 99, (500, 3)).astype(float), leaf_size=1
    )
    assert sorted(tree.members(np.flatnonzero(tree.is_leaf))) == list(range(500))
    for node in np.flatnonzero(~tree.is_leaf):
        children = tree.children(np.array([node]))
        centres = tree.centres[children]
        points = tree.points[tree.members(children)]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            ~np.eye(len(children), dtype=bool)
        ]
        assert (centres[0] == tree.centres[node]).all()
        assert np.linalg.norm(points - centres[0], axis=1).max() == tree.radii[node]
        assert distances.min() > tree.radii[children].max()


def test_search_on_clustered_data_is_exact_and_prunes_most_pairs():
    rng = np.random.default_rng(1)
    points = np.floor(
        rng.normal(0, 100, (40, 16))[rng.integers(40, size=4000)]
        + rng.normal(0, 3, (4000, 16))
    )
    ids = np.arange(4000)
    search = DualTreeSearch(
        CoverTree(points[:300]), ids[:300], CoverTree(points), ids, k=5
    )
    expected = [
        (query, vec_id, score)
        for query in range(300)
        for _, _, vec_id, score in brute_force_top_k(points, query, 5)
    ]
    assert list(zip(*search.run(), strict=True)) == expected
    assert search.compared < 0.5 * 300 * 4000


def test_ties_are_broken_by_smallest_id_across_blocks(spark):
    points = np.random.default_rng(2).integers(-1, 2, (300, 3))
    points[100:200] = points[100]
    df = spark.createDataFrame(list(enumerate((points / 256).tolist())), SCHEMA)
    result_df = top_inner_products(df.filter("vec_id % 3 = 0"), df, k=7, block_size=40)
    assert collect_sorted_tuples(result_df) == [
        match
        for query in range(0, 300, 3)
        for match in brute_force_top_k(points, query, 7)
    ]


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan]),
        (13, [math.inf]),
        (None, [9.0]),
    ]
    valid = [
        (0, [2.9, -0.1]),
        (0, [2.9, -0.1]),
        (1, [3.0]),
        (1, [3.0]),
        (2, []),
        (3, [1e30, 1.0]),
        (4, [-1e30]),
    ]
    df = spark.createDataFrame(
        [(*row, "clash") for row in invalid + valid], f"{SCHEMA}, score string"
    )
    result_df = top_inner_products(
        df.filter("vec_id NOT BETWEEN 1 AND 9"), df, k=9, scale=1
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 1, 6),
        (0, 3, 1, 6),
        (0, 4, 2, 0),
        (0, 5, 4, -(2**63)),
    ]


def test_self_matches_are_opt_in_and_empty_input_returns_no_rows(spark):
    df = spark.createDataFrame([(1, [2.0**27 + 1])], SCHEMA)
    assert collect_sorted_tuples(
        top_inner_products(df, df, 1, scale=1, skip_own_id=False)
    ) == [(1, 1, 1, (2**27 + 1) ** 2)]
    for inputs in ((df, df), (df, df.limit(0)), (df.limit(0), df)):
        assert top_inner_products(*inputs, k=1).collect() == []
