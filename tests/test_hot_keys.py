"""Tests that skew handling spreads a hot key (a third of the rows) across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from tests.support import assert_same_rows, collect_dicts, run_sql, get_reference_sql
from trunkwatch.operators.hot_keys import BROADCAST_LIMIT_SETTING, SkewSafeLookup
from trunkwatch.operators.ordered import SLICE_COLUMN, OrderedRows
from trunkwatch.plans import all_queries
from trunkwatch.session import default_settings

ROWS = 9_000


@pytest.fixture
def rows(spark):
    """Return rows with hot key 0. Times are skewed, with many ties, so equal-width time slices would be unbalanced."""
    row_id = col("id")
    return spark.range(ROWS).select(
        "id",
        when(row_id % 3 == 0, 0).otherwise(row_id % 500 + 1).alias("key"),
        when(row_id % 7 > 0, 5).otherwise(row_id * row_id - 1000).alias("time"),
        (F.hash(row_id) % 100).alias("value"),
    )


def test_hot_key_is_split_into_balanced_slices(rows):
    slice_counts = (
        OrderedRows(rows, ["key"], [col("time"), col("id")])
        .rows.groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_counts.agg(F.max("count")).first()[0] < ROWS / 25


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_running_aggregates_match_window_functions(rows, keys):
    ordered = OrderedRows(rows, keys, [col("time"), col("id")])
    window = Window.partitionBy(*keys).orderBy("time", "id")
    sums_df = rows.withColumn("total", F.sum("value").over(window))
    max_df = rows.withColumn(
        "high", F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    assert_same_rows(
        ordered.with_running_sums(total=col("value")).select(sums_df.columns),
        collect_dicts(sums_df),
    )
    assert_same_rows(
        ordered.with_max_before(high=col("value")).select(max_df.columns),
        collect_dicts(max_df),
    )


def test_hash_collision_does_not_merge_keys(rows):
    # Spark's hash functions skip nulls, so these two keys collide.
    is_even = col("id") % 2 == 0
    keyed_df = rows.withColumn(
        "key", struct(when(is_even, 1).alias("left"), when(~is_even, 1).alias("right"))
    )
    numbered_df = OrderedRows(keyed_df, ["key"], [col("id")]).with_running_sums(
        position=lit(1)
    )
    assert numbered_df.agg(F.max("position")).first()[0] == ROWS / 2


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, rows, without_broadcasts, how):
    lookup_df = spark.range(600).select(
        (col("id") % 300).alias("key"), col("id").alias("found")
    )
    assert_same_rows(
        SkewSafeLookup(lookup_df, ["key"]).join(rows, "id", how),
        collect_dicts(rows.join(lookup_df, "key", how)),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, rows, without_broadcasts):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = SkewSafeLookup(spark.range(501).toDF("key"), ["key"]).join(
            rows, spread_by="id"
        )
        partition_counts = joined_df.groupBy(spark_partition_id()).count()
        assert partition_counts.agg(F.max("count")).first()[0] < ROWS / 4


def test_broadcast_decision_uses_measured_bytes_not_row_count(spark):
    def make_lookup_df(width):
        return spark.range(10).select(
            col("id").alias("key"), array(repeat(lit("x"), width)).alias("texts")
        )

    with default_settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        assert [
            SkewSafeLookup(make_lookup_df(width), ["key"]).is_small
            for width in (1, 1000)
        ] == [True, False]


@pytest.mark.parametrize(
    "name",
    [
        "alert_top_callers",
        "callback_matches_stream",
        "capture_zone_silences",
        "fraud_contact_distance",
        "inference_running_latency",
        "late_call_report",
        "note_csv_rejected_lines",
        "note_reply_timeouts_stream",
    ],
)
def test_query_matches_reference_sql_with_salted_joins(
    spark, name, awkward_dir, without_broadcasts
):
    query = all_queries()[name]
    expected = run_sql(get_reference_sql(query), awkward_dir)
    assert expected, "the comparison would prove nothing"
    assert_same_rows(query(spark, awkward_dir), expected)
