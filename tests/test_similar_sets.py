"""Tests that the set similarity join matches brute-force results while pruning candidate pairs."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, floor, when

from tests.support import assert_same_rows, make_call_rows, collect_dicts, write_table
from trunkwatch.operators import similar_sets as sets
from trunkwatch.plans.fraud.rings import shared_victim_pairs
from trunkwatch.sources.tables import CALL_EVENTS


def brute_force_similar_pairs(rows, min_similarity, min_shared):
    members_by_owner = defaultdict(set)
    for owner, member in (row for row in rows if None not in row):
        members_by_owner[owner].add(member)
    for (owner_a, a), (owner_b, b) in combinations(sorted(members_by_owner.items()), 2):
        if (shared := len(a & b)) >= max(min_shared, min_similarity * len(a | b)):
            metrics = {
                "size_a": len(a),
                "size_b": len(b),
                "shared": shared,
                "similarity": shared / len(a | b),
            }
            yield {"owner_a": owner_a, "owner_b": owner_b, **metrics}


@pytest.mark.parametrize(
    ("similarity", "min_shared", "broadcasts"),
    [(Fraction(1, 5), 3, False), (Fraction(1, 2), 1, True)],
)
def test_similar_pairs_match_brute_force(
    spark, request, similarity, min_shared, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(5)
    rows = [
        (owner, int(rng.paretovariate(0.5)))
        for owner in range(600)
        for _ in range(rng.randrange(30))
    ]
    rows += [
        (-owner, member)
        for owner in (1, 2, 3)
        for member in range(owner * 900, owner * 900 + 3000)
    ]
    rows += [(None, 1), (1, None), (None, None)]
    pairs_df = sets.find_similar_sets(
        spark.createDataFrame(rows, "who int, what int"),
        "who",
        "what",
        similarity,
        min_shared,
    )
    assert_same_rows(
        pairs_df, list(brute_force_similar_pairs(rows, similarity, min_shared))
    )


def test_members_common_to_all_sets_generate_no_candidate_pairs(spark):
    position = col("id") % 10
    member = when(position < 3, -position).otherwise(col("id"))
    df = spark.range(50_000).select(
        floor(col("id") / 10).alias("owner"), member.alias("value")
    )
    assert sets._find_candidate_pairs(
        sets._rank_members_by_frequency(df, 3), Fraction(1, 5), 3
    ).isEmpty()


def test_shared_victim_and_similarity_thresholds_are_inclusive(spark, tmp_path):
    def make_calls(caller, num_shared, num_unique):
        callees = [f"+1{number}" for number in range(num_shared)] + [
            f"+1{caller}{number}" for number in range(num_unique)
        ]
        return [
            {"from_address": caller, "to_address": callee}
            for callee in [*callees, *callees, "+44", None]
        ]

    caller_specs = [
        ("+9😀", 3, 5),
        ("+9\uffff", 3, 7),
        ("+7", 3, 8),
        ("+6", 2, 0),
        ("+1", 3, 0),
        (" +5", 3, 0),
        (None, 3, 0),
    ]
    data_dir = write_table(
        tmp_path,
        CALL_EVENTS,
        make_call_rows(*(call for spec in caller_specs for call in make_calls(*spec))),
    )
    [pair] = collect_dicts(shared_victim_pairs(spark, data_dir))
    assert list(pair.values()) == ["+9\uffff", "+9😀", 10, 8, 3, 0.2]
