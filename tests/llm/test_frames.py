from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from tests.llm.samples import get_component_labels
from trunkwatch.llm import frames
from trunkwatch.llm.arrays import TokenizedWords, slice_by_size
from trunkwatch.llm.linking import partition_into_tiles, find_component_roots


def test_word_hash_ignores_position_and_case():
    words = TokenizedWords(["Straße, 42 café", "", "CAFÉ! straße 24"])
    street_hash, number_hash, cafe_hash, *remaining_hashes = words.hashes
    assert words.per_text.tolist() == [3, 0, 3]
    assert (
        remaining_hashes[:2] == [cafe_hash, street_hash]
        and remaining_hashes[2] != number_hash
    )


def test_slices_respect_size_limit_except_for_oversized_items():
    assert list(slice_by_size(np.array([4, 6, 25, 1, 1]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_splits_words_on_ascii_whitespace_only():
    words, counts = frames.split_words(
        pa.array([" A\x0b\x0cb \r\n", "", " \t", "É x\x1cy"])
    )
    assert (words.to_pylist(), counts.tolist()) == (
        ["a", "b", "É x\x1cy"],
        [2, 0, 0, 1],
    )


def test_tally_preserves_counts_when_buffer_overflows(monkeypatch):
    monkeypatch.setattr(frames, "_TALLY_ROWS", 3)
    key_batches = [[1, 2, 3], [1, 2, 3], [1, 2], [4, 5, 6, 7], [1]]
    totals = Counter()
    for batch in frames.tally(
        (pa.table({"key": keys, "count": [1] * len(keys)}) for keys in key_batches),
        ["key"],
    ):
        totals.update(dict(zip(*batch.to_pydict().values(), strict=True)))
    assert totals == Counter(key for keys in key_batches for key in keys)


def test_filter_most_frequent_never_exceeds_limit(spark):
    counts_df = spark.createDataFrame(
        [("a", n) for n in (90, 9, 9, 9, 1)] + [("b", 5), ("b", 1)],
        "part string, n long",
    )
    most_frequent_df = frames.filter_most_frequent(counts_df, "n", 6, per=["part"])
    assert sorted(map(tuple, most_frequent_df.collect())) == [
        ("a", 90),
        ("b", 1),
        ("b", 5),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        frames.bounded_sample(spark.range(0, 500, 1, num_partitions), col("id"), 20)
        for num_partitions in (1, 7)
    )
    assert len(first) == 20 and first == second


def test_each_probe_pair_is_assigned_to_exactly_one_bounded_tile(spark):
    members_df = spark.range(60).selectExpr(
        "0 AS group", "id AS node", "id < 25 AS is_probe", "0.125D AS load"
    )
    assignments = partition_into_tiles(members_df).collect()
    pair_counts = Counter(
        frozenset((row.node, column.node))
        for row in assignments
        for column in assignments
        if row.tile == column.tile
        and row.is_row
        and column.is_column
        and (row.node < column.node or not column.is_row)
    )
    assert pair_counts == {
        frozenset((probe, other)): 1
        for probe in range(25)
        for other in range(probe + 1, 60)
    }
    assert max(Counter(assignment.tile for assignment in assignments).values()) < 25


def test_component_root_is_smallest_connected_node():
    src_nodes, dst_nodes = np.random.default_rng(0).integers(200, size=(2, 150))
    assert find_component_roots(
        200, src_nodes, dst_nodes
    ).tolist() == get_component_labels(200, zip(src_nodes, dst_nodes, strict=True))
