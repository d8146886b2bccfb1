"""Exact Jaccard set similarity join, with prefix and positional filtering (Xiao et al., 2008).

Members of all sets are sorted in one global order, rarest first. Two sets that share n members must have a
common member followed by at least n - 1 others in both. Only each set's prefix is therefore used to generate
candidates: a very frequent member produces no candidate pairs, but still counts toward the overlap of those found.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import materialize
from trunkwatch.operators.ordered import OrderedRows
from trunkwatch.session import get_parallelism

_OWNERS_PER_SLICE = 256
_MEMBERS_PER_CHUNK = 1024


def _rank_members_by_frequency(df: DataFrame, min_shared: int) -> DataFrame:
    """Return one row per ``owner`` and shared ``member`` ID, with the set ``size`` and member frequency (``holders``).

    ``remaining`` is the suffix length: the number of the owner's members from this one through its most frequent.
    """
    entries_df = materialize(df.dropna().distinct())
    frequencies_df = (
        entries_df.groupBy("value")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    member_lookup = SkewSafeLookup(
        frequencies_df.withColumn("member", monotonically_increasing_id()), ["value"]
    )
    sizes_df = (
        entries_df.groupBy("owner")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_shared)
    )
    shared_members_df = member_lookup.join(entries_df, spread_by="owner").drop("value")
    with_sizes_df = materialize(
        SkewSafeLookup(sizes_df, ["owner"]).join(shared_members_df, spread_by="member")
    )
    by_frequency_desc = OrderedRows(
        with_sizes_df, ["owner"], [-col("holders"), col("member")]
    )
    return materialize(by_frequency_desc.with_running_sums(remaining=lit(1)))


def _is_similar(overlap: Column, size_sum: Column, min_similarity: Fraction) -> Column:
    return (
        overlap * min_similarity.denominator
        >= (size_sum - overlap) * min_similarity.numerator
    )


def _find_candidate_pairs(
    ranked_df: DataFrame, min_similarity: Fraction, min_shared: int
) -> DataFrame:
    """Return the pairs that pass both filters. ``reach`` is the smaller set's suffix length at their first match."""
    size = col("size")
    remaining = col("remaining")
    num_partitions = get_parallelism(ranked_df.sparkSession)
    num_salts = least(ceil(col("holders") / _OWNERS_PER_SLICE), lit(num_partitions))

    def build_join_side(side: str, min_other_size: Column, salt: Column) -> DataFrame:
        prefixes_df = ranked_df.filter(
            (remaining >= min_shared)
            & _is_similar(remaining, size + min_other_size, min_similarity)
        )
        side_cols = (
            col(column).alias(f"{side}_{column}")
            for column in ("owner", "size", "remaining")
        )
        # The join output is much larger than its input, so partitions must not be coalesced by input size.
        return prefixes_df.select(
            "member", salt.alias("slice"), *side_cols
        ).repartition(num_partitions, "member", "slice")

    small_df = build_join_side("small", size, explode(sequence(lit(0), num_salts - 1)))
    large_df = build_join_side("large", remaining, pmod(xxhash64("owner"), num_salts))
    max_overlap = least("small_remaining", "large_remaining")
    size_sum = col("small_size") + col("large_size")
    return (
        small_df.join(large_df.hint("merge"), ["member", "slice"])
        .filter(
            "small_size < large_size OR (small_size = large_size AND small_owner < large_owner)"
        )
        .filter(_is_similar(max_overlap, size_sum, min_similarity))
        .groupBy("small_owner", "large_owner", "small_size", "large_size")
        .agg(F.max("small_remaining").alias("reach"))
    )


def _with_overlap_count(candidates_df: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Count each pair's ``shared`` members by probing the larger set with chunks of the smaller set."""

    def get_chunk_id(suffix_length_col: str) -> Column:
        return ceil(col(suffix_length_col) / _MEMBERS_PER_CHUNK)

    pair_cols = candidates_df.drop("reach").columns
    grouped_by_chunk = ranked_df.groupBy(
        col("owner").alias("small_owner"), get_chunk_id("remaining").alias("chunk")
    )
    chunk_lookup = SkewSafeLookup(
        grouped_by_chunk.agg(collect_list("member").alias("members")),
        ["small_owner", "chunk"],
    )
    pair_chunks_df = candidates_df.withColumn(
        "chunk", explode(sequence(lit(1), get_chunk_id("reach")))
    )
    probe_df = chunk_lookup.join(pair_chunks_df, spread_by="large_owner").select(
        *pair_cols, explode("members").alias("member")
    )
    membership_lookup = SkewSafeLookup(
        ranked_df.select(col("owner").alias("large_owner"), "member"),
        ["large_owner", "member"],
    )
    return (
        membership_lookup.join(probe_df, spread_by="small_owner", how="semi")
        .groupBy(pair_cols)
        .agg(count("*").alias("shared"))
    )


def find_similar_sets(
    df: DataFrame,
    owner_col: str,
    member_col: str,
    min_similarity: Fraction,
    min_shared: int = 1,
) -> DataFrame:
    """Find all owner pairs with at least ``min_shared`` common members and Jaccard similarity >= ``min_similarity``.

    Returns ``owner_a`` (the lesser), ``owner_b``, ``size_a``, ``size_b``, ``shared`` and ``similarity``. Rows
    with nulls are dropped and duplicates count once. The input may be arbitrarily skewed by owner or member.
    """
    ranked_df = _rank_members_by_frequency(
        df.select(col(owner_col).alias("owner"), col(member_col).alias("value")),
        min_shared,
    )
    pairs_df = _with_overlap_count(
        materialize(_find_candidate_pairs(ranked_df, min_similarity, min_shared)),
        ranked_df,
    )
    sides = [
        expr(f"struct({side}_owner AS owner, {side}_size AS size)")
        for side in ("small", "large")
    ]
    first = least(*sides)
    second = greatest(*sides)
    overlap = col("shared")
    size_sum = col("small_size") + col("large_size")
    return pairs_df.filter(
        (overlap >= min_shared) & _is_similar(overlap, size_sum, min_similarity)
    ).select(
        first["owner"].alias("owner_a"),
        second["owner"].alias("owner_b"),
        first["size"].alias("size_a"),
        second["size"].alias("size_b"),
        "shared",
        (overlap / (size_sum - overlap)).alias("similarity"),
    )
