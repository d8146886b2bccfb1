"""Detect late records based on the log order within each topic partition.

A window is closed by the partition's first record whose timestamp reaches the window end plus the
allowed lateness, and any subsequent records for that window are late. Unlike Spark's watermark, which
advances between micro-batches, this does not depend on how the stream is batched.
"""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, stack

from trunkwatch.functions import clock
from trunkwatch.operators.hot_keys import SkewSafeLookup

ALLOWED_LATENESS_SECONDS = 30


def _find_window_closing_records(
    records: DataFrame, window_seconds: int, allowances: Sequence[int]
) -> DataFrame:
    """Return the closing record's ID (``closed_by``, null if none) per partition, window and allowed lateness."""
    # Records in the same time bucket belong to the same window and close the same windows.
    bucket = clock.window_start("record_ts", gcd(window_seconds, *allowances)).alias(
        "slot"
    )
    buckets = records.groupBy("topic_partition", bucket).agg(
        F.min("record_id").alias("first_id")
    )

    cutoff = clock.add_seconds("slot", -window_seconds - col("allowance_seconds"))
    current_start = clock.window_start("slot", window_seconds)
    closed_start = clock.window_start(cutoff, window_seconds)
    windows = stack(lit(2), current_start, lit(None), closed_start, "first_id").alias(
        "window_start", "first_id"
    )
    newest_first = Window.partitionBy("topic_partition", "allowance_seconds").orderBy(
        desc("window_start")
    )
    return (
        buckets.withColumn("allowance_seconds", explode(lit(list(allowances))))
        .select("topic_partition", "allowance_seconds", windows)
        .groupBy("topic_partition", "allowance_seconds", "window_start")
        .agg(F.min("first_id").alias("closed_by"))
        .withColumn("closed_by", F.min("closed_by").over(newest_first))
    )


def flag_late_records(
    records: DataFrame, window_seconds: int, allowances: Sequence[int]
) -> DataFrame:
    """Return one row per record and ``allowance_seconds``, with its ``window_start`` and an ``is_late`` flag.

    The log is never sorted: closing records come from an aggregate that scales with time span, not record count.
    """
    closing_lookup = SkewSafeLookup(
        _find_window_closing_records(records, window_seconds, allowances),
        ["topic_partition", "window_start"],
    )
    windowed = records.withColumn(
        "window_start", clock.window_start("record_ts", window_seconds)
    )
    is_late = coalesce(col("record_id") > col("closed_by"), lit(False))
    return (
        closing_lookup.join(windowed, spread_by="record_id")
        .withColumn("is_late", is_late)
        .drop("closed_by")
    )
