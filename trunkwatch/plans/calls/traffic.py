"""Traffic reports: call volumes, top prefixes and numbers, and distinct callers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    grouping_id,
    inline,
    lag,
    lit,
    row_number,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from trunkwatch.functions import clock, phone
from trunkwatch.operators.call_records import international, count_calls_by_prefix
from trunkwatch.operators.materialize import observe_counts
from trunkwatch.operators.ranking import top_n_per_group
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.sources.tables import CALL_EVENTS
from trunkwatch.streaming.job import Report, create_scratch_output

CALLER_SKETCH_SCHEMA = "country_prefix string, day date, calls bigint, callers binary"

# 2**14 hashes per sketch: exact up to that many callers, with a standard error of 0.8 percent above that.
_SKETCH_SIZE_LOG2 = 14
_NUM_TOP_PREFIXES = 10


def _first_occurrence_level(keys: Sequence[str]) -> Column:
    """Return the coarsest rollup level at which a row is the first occurrence of its caller in its group.

    Expects one row per caller and combination of ``keys``.
    """
    caller_window = Window.partitionBy("from_address").orderBy(*keys)
    level = when(row_number().over(caller_window) == 1, 0)
    for depth, key in enumerate(keys[:-1], 1):
        level = level.when(~lag(key).over(caller_window).eqNullSafe(col(key)), depth)
    return level.otherwise(len(keys))


def call_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up calls and distinct callers by local date, country and zone; ``level`` is the number of grouping keys."""
    keys = ("call_date", "from_country_code", "capture_zone")
    calls = CALL_EVENTS.read(spark, data_dir).withColumn(
        "call_date", clock.local_date("record_ts")
    )
    # Pre-aggregate to limit skew: even the busiest caller then has no more rows to sort than the report has.
    per_caller = calls.groupBy(*keys, "from_address").count()
    # A distinct count would shuffle each row once per level, whereas first-occurrence counts are additive.
    with_first_level = per_caller.withColumn(
        "first_level", _first_occurrence_level(keys)
    )
    partial_counts = with_first_level.groupBy(*keys, "first_level").agg(
        F.sum("count").alias("calls"),
        F.sum(when(phone.is_foreign("from_address"), col("count")).otherwise(0)).alias(
            "international"
        ),
        count("from_address").alias("callers"),
    )
    level = len(keys) - bit_count(grouping_id())
    totals = partial_counts.rollup(*keys).agg(
        level.alias("level"),
        F.sum("calls").alias("calls"),
        F.sum("international").alias("international"),
        F.sum(when(col("first_level") <= level, col("callers"))).alias("callers"),
    )
    return totals.select("level", *keys, "calls", "international", "callers")


def top_prefixes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten international prefixes per hour, with their share of calls and previous-hour count."""
    counts = count_calls_by_prefix(
        CALL_EVENTS.read(spark, data_dir), seconds=clock.HOUR
    )
    hour_index = clock.window_index("window_start", clock.HOUR)
    prev_hour_window = (
        Window.partitionBy("country_prefix").orderBy(hour_index).rangeBetween(-1, -1)
    )
    with_prev_hour = counts.withColumn(
        "prev_hour_calls", coalesce(F.sum("calls").over(prev_hour_window), lit(0))
    )
    shares = with_prev_hour.withColumn(
        "share", col("calls") / F.sum("calls").over(Window.partitionBy("window_start"))
    )
    return top_n_per_group(
        shares, ["window_start"], "calls", "country_prefix", _NUM_TOP_PREFIXES
    ).select(
        col("window_start").alias("hour_start"),
        "position",
        "country_prefix",
        "calls",
        "share",
        "prev_hour_calls",
    )


def sketch_daily_callers(spark: SparkSession, source: Source, output: Sink) -> Report:
    """Write a distinct-caller sketch per prefix and UTC day. The sketches can be merged over any date range.

    Theta sketches are used because their estimate depends only on the set of callers, whereas the
    estimate of Spark's HLL sketches also depends on insertion order.
    """
    calls = international(source.read(spark, CALL_EVENTS.schema))
    daily_sketches = calls.groupBy(
        "country_prefix", clock.utc_date("record_ts").alias("day")
    ).agg(
        count("*").alias("calls"),
        theta_sketch_agg("from_address", _SKETCH_SIZE_LOG2).alias("callers"),
    )
    sketches, metrics = observe_counts(daily_sketches, sketches=True)
    output.write(sketches)
    return metrics.get


def merge_caller_sketches(
    sketches: DataFrame, first_day: date = date.min, last_day: date = date.max
) -> DataFrame:
    """Merge the daily sketches in a date range into total ``calls`` and estimated distinct ``callers`` per prefix."""
    callers = theta_sketch_estimate(theta_union_agg("callers", _SKETCH_SIZE_LOG2))
    in_range = sketches.filter(
        col("day").between(first_day.isoformat(), last_day.isoformat())
    )
    return in_range.groupBy("country_prefix").agg(
        F.sum("calls").alias("calls"), callers.alias("callers")
    )


def estimate_callers(
    spark: SparkSession,
    sketches: Source,
    output: Sink,
    first_day: date = date.min,
    last_day: date = date.max,
) -> Report:
    """Estimate distinct callers per prefix in a date range from stored sketches, without rescanning the calls."""
    daily_sketches = sketches.read(spark, CALLER_SKETCH_SCHEMA)
    estimates, metrics = observe_counts(
        merge_caller_sketches(daily_sketches, first_day, last_day), prefixes=True
    )
    output.write(estimates)
    return metrics.get


def distinct_callers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct callers per prefix, for each day and across all days (period 'all')."""
    output = create_scratch_output(spark)
    sketch_daily_callers(spark, CALL_EVENTS.folder(data_dir), output)
    sketches = output.read(spark, CALLER_SKETCH_SCHEMA)
    daily_estimates = sketches.select(
        "country_prefix",
        col("day").cast("string").alias("period"),
        "calls",
        theta_sketch_estimate("callers").alias("callers"),
    )
    return daily_estimates.unionByName(
        merge_caller_sketches(sketches).withColumn("period", lit("all"))
    )


def find_heavy_callers(calls: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return exact counts for the addresses that account for at least ``1 / inverse_support`` of the records.

    A frequent-items pass selects the candidates and a second scan counts only those, so the long
    tail of addresses is never shuffled.
    """
    addresses = calls.select("from_address").dropna()
    frequent_items = addresses.freqItems(["from_address"], 1 / (2 * inverse_support))
    candidates = frequent_items.select(explode(frequent_items[0]).alias("candidate"))
    # Safe to broadcast: there are at most 2 * inverse_support candidates, regardless of table size.
    joined = addresses.join(
        broadcast(candidates), col("from_address") == col("candidate"), "left"
    )
    counts = joined.groupBy(col("candidate").alias("from_address")).agg(
        count("*").alias("calls")
    )
    totals = counts.agg(
        collect_list(struct("*")).alias("candidates"),
        F.sum("calls").alias("total_calls"),
    )
    return totals.select(inline("candidates"), "total_calls").filter(
        col("from_address").isNotNull()
        & (col("calls") * inverse_support >= col("total_calls"))
    )


def heavy_callers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that place at least 0.2 percent of all calls, such as gateways and hijacked trunks."""
    return find_heavy_callers(CALL_EVENTS.read(spark, data_dir))
