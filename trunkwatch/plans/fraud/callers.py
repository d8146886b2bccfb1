"""Caller-level fraud signals: automated dialing, caller ID spoofing and callback scams."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    last,
    lead,
    lit,
    substr,
    unix_micros,
    when,
)

from trunkwatch.functions import clock, phone
from trunkwatch.operators.call_records import filter_cross_border_calls
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.ordered import SLICE_COLUMN, OrderedRows
from trunkwatch.operators.ranking import most_frequent
from trunkwatch.plans.fraud.watch import CALLBACK_WINDOW_SECONDS
from trunkwatch.sources.tables import CALL_EVENTS

_MAX_HUMAN_CALLEES = 10
_MIN_SEQUENTIAL_NUMBERS = 5


def caller_fanout_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return callers that dial more than ten distinct numbers within a clock hour."""
    caller_hour_keys = ["from_address", "hour_start"]
    calls = CALL_EVENTS.read(spark, data_dir).filter(phone.is_e164_like("from_address"))
    calls = calls.withColumn("hour_start", clock.window_start("record_ts", clock.HOUR))
    # Two distinct counts shuffle every call three times, so first filter out low-volume callers with a plain count.
    high_volume_callers = (
        calls.groupBy(caller_hour_keys)
        .count()
        .filter(col("count") > _MAX_HUMAN_CALLEES)
    )
    return (
        SkewSafeLookup(high_volume_callers.drop("count"), caller_hour_keys)
        .join(calls, spread_by="record_id", how="semi")
        .groupBy(caller_hour_keys)
        .agg(
            count("*").alias("calls"),
            count_distinct("to_address").alias("callees"),
            count_distinct("capture_zone").alias("zones"),
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
        )
        .filter(col("callees") > _MAX_HUMAN_CALLEES)
    )


def _merge_adjacent_segments(
    segments: DataFrame,
    partition_cols: list[str],
    window_spec: WindowSpec,
    is_adjacent: Column,
) -> DataFrame:
    """Merge each segment into the previous one if ``is_adjacent`` holds and it continues the number sequence."""
    number_diff = col("first_number") - lag("last_number").over(window_spec)
    is_run_start = ~coalesce(is_adjacent & number_diff.between(0, 1), lit(False))
    cumulative_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        segments.withColumn("opener", when(is_run_start, col("first_record_id")))
        .withColumn("run", last("opener", ignorenulls=True).over(cumulative_window))
        .groupBy(col("run").alias("first_record_id"), *partition_cols)
        .agg(
            F.min("first_number").alias("first_number"),
            F.max("last_number").alias("last_number"),
            F.sum("calls").alias("calls"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            bool_or("at_cut").alias("at_cut"),
        )
    )


def sequential_dialing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of successive calls from one caller to five or more consecutive numbers, allowing redials.

    Each call starts as its own segment. Segments are first merged within each slice of a caller's
    calls, then the few that touch a slice boundary are merged across slices.
    """
    dialed_number = substr("to_address", lit(2)).cast("long")
    dialed_calls = (
        CALL_EVENTS.read(spark, data_dir)
        .filter(
            phone.is_e164_like("from_address")
            & col("to_address").rlike(r"\A\+[0-9]{1,15}\z")
        )
        .select(
            "from_address",
            col("record_id").alias("first_record_id"),
            col("record_ts").alias("started_at"),
            dialed_number.alias("first_number"),
        )
    )
    ordered_calls = OrderedRows(
        dialed_calls,
        ["from_address"],
        [unix_micros("started_at"), col("first_record_id")],
    )
    neighbours = lag("first_number").over(ordered_calls.within_slice), lead(
        "first_number"
    ).over(ordered_calls.within_slice)
    segments = ordered_calls.rows.withColumns(
        {
            "last_number": col("first_number"),
            "ended_at": col("started_at"),
            "calls": lit(1),
            "at_cut": ordered_calls.is_sliced()
            & (neighbours[0].isNull() | neighbours[1].isNull()),
        }
    )
    meets_min_length = (
        col("last_number") - col("first_number") + 1 >= _MIN_SEQUENTIAL_NUMBERS
    )
    segments = (
        _merge_adjacent_segments(
            segments,
            ["from_address", SLICE_COLUMN],
            ordered_calls.within_slice,
            lit(True),
        )
        .filter(col("at_cut") | meets_min_length)
        .withColumn("complete_run", when(~col("at_cut"), col("first_record_id")))
    )
    partition_cols = ["from_address", "complete_run"]
    cross_slice_window = Window.partitionBy(*partition_cols).orderBy(
        "started_at", "first_record_id"
    )
    runs = _merge_adjacent_segments(
        segments,
        partition_cols,
        cross_slice_window,
        col(SLICE_COLUMN) != lag(SLICE_COLUMN).over(cross_slice_window),
    )
    return runs.filter(meets_min_length).drop("complete_run", "at_cut")


def caller_country_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per prefix, how often a caller's number does not match its declared dialing code.

    A mismatch indicates a spoofed or mislabelled number.
    """
    declared_code = col("from_country_dialing_code")
    mismatched_code = when(
        phone.mismatches_dialing_code("from_address", "from_country_dialing_code"),
        declared_code,
    )
    code_counts = (
        CALL_EVENTS.read(spark, data_dir)
        .filter(phone.is_e164_like("from_address") & declared_code.isNotNull())
        .groupBy(
            phone.prefix("from_address").alias("country_prefix"),
            mismatched_code.alias("false_claim"),
        )
        .count()
    )
    checked_count = F.sum("count")
    mismatch_count = F.sum(
        when(col("false_claim").isNotNull(), col("count")).otherwise(0)
    )
    return code_counts.groupBy("country_prefix").agg(
        checked_count.alias("checked"),
        mismatch_count.alias("mismatched"),
        (mismatch_count / checked_count).alias("mismatch_rate"),
        most_frequent("false_claim", "count").alias("top_claimed_code"),
    )


def lure_callback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign numbers that are called back within 30 minutes, with the share of their callees who call back.

    These numbers are candidates for blocking. Each outbound call is compared only with the latest preceding
    inbound call for the same pair, so the cost stays linear however often two numbers call each other.
    """
    pair_keys = ["foreign_address", "home_address"]
    is_inbound = col("is_inbound")
    calls = filter_cross_border_calls(CALL_EVENTS.read(spark, data_dir)).select(
        *pair_keys, "is_inbound", "record_ts", "record_id"
    )
    # On timestamp ties, sort outbound calls first: they cannot be callbacks to a simultaneous inbound call.
    ordered_calls = OrderedRows(
        calls,
        pair_keys,
        [unix_micros("record_ts"), is_inbound.cast("int"), col("record_id")],
    )
    is_callback = ~is_inbound & (
        col("record_ts") <= clock.add_seconds("last_lure", CALLBACK_WINDOW_SECONDS)
    )
    return (
        ordered_calls.with_max_before(last_lure=when(is_inbound, col("record_ts")))
        .groupBy(pair_keys)
        .agg(
            count_if(is_inbound).alias("lures"),
            count_if(is_callback).alias("callbacks"),
        )
        .groupBy("foreign_address")
        .agg(
            F.sum("lures").alias("lures"),
            F.sum("callbacks").alias("callbacks"),
            count_if(col("lures") > 0).alias("people_rung"),
            count_if(col("callbacks") > 0).alias("people_returning"),
        )
        .filter(col("callbacks") > 0)
        .withColumn("return_rate", col("people_returning") / col("people_rung"))
    )
