"""Feed throughput, completeness and latency checks. The detector cannot find spikes in missing or late data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    is_variant_null,
    lag,
    lit,
    octet_length,
    posexplode,
    sequence,
    zeroifnull,
)

from trunkwatch.functions import clock
from trunkwatch.functions.strict_json import PAYLOAD
from trunkwatch.operators import lateness
from trunkwatch.operators.call_records import CALL_FIELDS, WINDOW_SECONDS
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.ranking import latency_percentiles
from trunkwatch.sources.tables import CALL_EVENTS, NOTE_MESSAGES, SIP_RAW, Table

_MIN_SILENCE_SECONDS = 15 * clock.MINUTE
_CANDIDATE_LATENESS_SECONDS = (
    lateness.ALLOWED_LATENESS_SECONDS,
    5 * clock.MINUTE,
    clock.HOUR,
)


def topic_throughput_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly record counts, payload bytes and the running record total for each input topic."""

    def read_topic(topic: Table) -> DataFrame:
        return topic.read(spark, data_dir).select(
            lit(topic.name).alias("topic"), "arrived_at", "payload"
        )

    hourly = (
        read_topic(SIP_RAW)
        .unionByName(read_topic(NOTE_MESSAGES))
        .groupBy(
            "topic", clock.window_start("arrived_at", clock.HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("records"),
            zeroifnull(F.sum(octet_length("payload"))).alias("payload_bytes"),
        )
    )
    return hourly.withColumns(
        {
            "records_per_second": col("records") / clock.HOUR,
            "total_records": F.sum("records").over(
                Window.partitionBy("topic").orderBy("hour_start")
            ),
        }
    )


def call_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each call field is missing, null, empty or populated, per UTC day of arrival."""
    # Casting a value to a string is expensive and few messages contain an empty string, so check the payload first.
    may_be_empty = col("payload").contains('""').alias("may_be_empty")
    values = array(*map(PAYLOAD.value, CALL_FIELDS)).alias("values")
    counts = (
        PAYLOAD.parse(SIP_RAW.read(spark, data_dir, spread=True))
        .filter(PAYLOAD.is_object())
        .select(
            clock.utc_date("arrived_at").alias("arrival_date"), may_be_empty, values
        )
        .select(
            "arrival_date", "may_be_empty", posexplode("values").alias("field", "value")
        )
        .groupBy("arrival_date", "field")
        .agg(
            count_if(col("value").isNull()).alias("missing"),
            count_if(is_variant_null("value")).alias("json_null"),
            count_if(col("may_be_empty") & (col("value").cast("string") == "")).alias(
                "empty"
            ),
            count("value").alias("present"),
        )
    )
    filled = col("present") - col("json_null") - col("empty")
    return counts.withColumns(
        {"field": lit(list(CALL_FIELDS))[col("field")], "filled": filled}
    ).drop("present")


def _find_arrival_gaps(calls: DataFrame) -> DataFrame:
    """Find gaps between a zone's consecutive arrivals that exceed the minimum silence duration.

    Such a gap cannot fit inside a bucket of that duration, so only each bucket's first and last arrival are needed.
    """
    buckets = calls.groupBy(
        "capture_zone", clock.window_index("arrived_at", _MIN_SILENCE_SECONDS)
    ).agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    gaps = buckets.select(
        "capture_zone",
        lag("last")
        .over(Window.partitionBy("capture_zone").orderBy("first"))
        .alias("silent_from"),
        col("first").alias("silent_until"),
    )
    return gaps.filter(
        col("silent_until") > clock.add_seconds("silent_from", _MIN_SILENCE_SECONDS)
    )


def capture_zone_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 15 minutes in which no record arrived from a zone.

    ``delivered_later`` counts records with an event time inside the gap that arrived after it, which
    distinguishes a probe that was buffering from one that was down.
    """
    calls = CALL_EVENTS.read(spark, data_dir).filter(col("capture_zone").isNotNull())
    gap_keys = ["capture_zone", "silent_from", "silent_until"]
    hours = sequence(
        clock.window_index("silent_from", clock.HOUR),
        clock.window_index("silent_until", clock.HOUR),
    )
    gap_lookup = SkewSafeLookup(
        _find_arrival_gaps(calls).withColumn("hour", explode(hours)),
        ["capture_zone", "hour"],
    )

    event_time = col("record_ts")
    gap_end = col("silent_until")
    delayed_calls = (
        gap_lookup.join(
            calls.withColumn("hour", clock.window_index(event_time, clock.HOUR)),
            spread_by="record_id",
        )
        .filter(
            (col("silent_from") < event_time)
            & (event_time < gap_end)
            & (col("arrived_at") >= gap_end)
        )
        .select(*gap_keys, "record_id")
    )
    return (
        delayed_calls.unionByName(
            gap_lookup.table.select(gap_keys), allowMissingColumns=True
        )
        .groupBy(
            *gap_keys,
            clock.millis_between("silent_from", "silent_until").alias("silent_ms"),
        )
        .agg(count("record_id").alias("delivered_later"))
    )


def late_call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls per zone that would be dropped with an allowed lateness of 30 seconds, 5 minutes or 1 hour."""
    return (
        lateness.flag_late_records(
            CALL_EVENTS.read(spark, data_dir),
            WINDOW_SECONDS,
            _CANDIDATE_LATENESS_SECONDS,
        )
        .groupBy("capture_zone", "allowance_seconds")
        .agg(count("*").alias("records"), count_if("is_late").alias("late"))
        .withColumn("late_share", col("late") / col("records"))
    )


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival delay statistics per zone. Delays can be negative when a probe's clock is ahead."""
    delay_ms = clock.millis_between("record_ts", "arrived_at")
    by_zone = CALL_EVENTS.read(spark, data_dir).groupBy("capture_zone")
    return by_zone.agg(
        count("*").alias("records"),
        F.min(delay_ms).alias("min_ms"),
        F.max(delay_ms).alias("max_ms"),
        count_if(delay_ms > 30_000).alias("over_30s"),
        *latency_percentiles(delay_ms),
    )


def probe_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a zone's event times exceed arrival times, with a lower bound on its clock drift.

    A clock that is ahead advances the high watermark of every topic partition, so calls from other zones
    are dropped as late.
    """
    drift_ms = clock.millis_between("arrived_at", "record_ts")
    return (
        CALL_EVENTS.read(spark, data_dir)
        .groupBy(
            "capture_zone",
            clock.window_start("arrived_at", clock.HOUR).alias("hour_start"),
        )
        .agg(
            count("*").alias("records"),
            count_if(drift_ms > 0).alias("early"),
            F.max(drift_ms).alias("ahead_ms"),
        )
        .filter(col("early") > 0)
    )
