"""Streaming per-number fraud detection: call bursts, callbacks to lure calls and compromised lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    sort_array,
    struct,
    unix_seconds,
)

from trunkwatch.functions import clock, phone
from trunkwatch.operators.call_records import OUTBOUND, filter_cross_border_calls
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import cached
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.sources.tables import CALL_EVENTS
from trunkwatch.streaming.backlog import PendingRowBuffer
from trunkwatch.streaming.changes import ChangeLog
from trunkwatch.streaming.job import Replay, Report, StreamJob, create_scratch_output
from trunkwatch.streaming.progress import WatermarkTracker, Step
from trunkwatch.streaming.sessions import Sessionizer
from trunkwatch.streaming.windows import ArrivalWindowCounter

MAX_DELAY_SECONDS = clock.HOUR
CALLBACK_WINDOW_SECONDS = 30 * clock.MINUTE

_CALL_ROUTE_COLUMNS = (
    "topic_partition",
    "arrived_at",
    "direction",
    "from_address",
    "to_address",
)


def follow_caller_bursts(
    job: StreamJob,
    source: Source,
    output: Sink,
    gap_seconds: int = 5 * clock.MINUTE,
    max_calls: int = 10,
) -> Report:
    """Sessionize calls per foreign caller and emit the sessions with more than ``max_calls`` calls.

    A gap longer than ``gap_seconds`` closes a session. Calls that arrive over an hour late are dropped, so a
    burst is emitted about an hour after it ends.
    """
    sessionizer = Sessionizer(job, "from_address", gap_seconds, MAX_DELAY_SECONDS)
    calls = job.read(source, CALL_EVENTS.schema).select(
        "topic_partition", "arrived_at", "record_ts", "from_address"
    )

    def process_batch(batch: DataFrame, step: Step) -> None:
        if (
            closed_sessions := sessionizer.advance(
                batch.filter(phone.is_foreign("from_address")), step
            )
        ) is not None:
            job.write_counted(
                closed_sessions.filter(col("calls") > max_calls),
                output,
                step.batch_id,
                bursts=True,
            )

    return WatermarkTracker(job).for_each_step(calls, process_batch)


def caller_burst_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored calls through :func:`follow_caller_bursts` and return the detected bursts."""
    output = create_scratch_output(spark)
    follow_caller_bursts(Replay(spark), CALL_EVENTS.folder(data_dir), output)
    return output.read(
        spark,
        "from_address string, session_start timestamp, session_end timestamp, calls bigint",
    )


def _pairs(lures: DataFrame, callbacks: DataFrame, within_seconds: int) -> DataFrame:
    """Range-join lures to callbacks. The join key includes a time bucket, so only calls close in time are compared."""
    address_keys = ["foreign_address", "home_address"]

    def build_join_side(calls: DataFrame, alias: str, time_bucket: Column) -> DataFrame:
        return calls.select(
            *address_keys,
            time_bucket.alias("period"),
            struct("record_id", "record_ts", "is_new").alias(alias),
        )

    time_bucket = clock.window_index("record_ts", within_seconds)
    callback_lookup = SkewSafeLookup(
        build_join_side(
            callbacks, "callback", explode(array(time_bucket - 1, time_bucket))
        ),
        [*address_keys, "period"],
    )
    delay_us = clock.micros_between("lure.record_ts", "callback.record_ts")
    return (
        callback_lookup.join(
            build_join_side(lures, "lure", time_bucket), spread_by="lure.record_id"
        )
        .filter(
            delay_us.between(1, within_seconds * clock.MICROS_PER_SECOND)
            & (col("lure.is_new") | col("callback.is_new"))
        )
        .select(
            col("lure.record_id").alias("lure_id"),
            col("callback.record_id").alias("callback_id"),
            *address_keys,
            clock.floor_div(delay_us, 1000).alias("delay_ms"),
        )
    )


def match_callbacks(
    job: StreamJob,
    source: Source,
    output: Sink,
    within_seconds: int = CALLBACK_WINDOW_SECONDS,
) -> Report:
    """Match each inbound international call (the lure) to its outbound callbacks within ``within_seconds``.

    A pair is emitted once both of its records have arrived. Calls that arrive over an hour late are dropped.
    """
    arrival_cutoff = unix_seconds("record_ts") + MAX_DELAY_SECONDS + 1
    call_buffer = PendingRowBuffer(job, "calls", due=arrival_cutoff + within_seconds)
    is_on_time = col("arrived_at") <= clock.add_seconds("record_ts", MAX_DELAY_SECONDS)
    is_lure = col("is_inbound")

    def process_batch(batch: DataFrame, step: Step) -> None:
        new_calls = filter_cross_border_calls(batch.filter(is_on_time)).drop(
            *_CALL_ROUTE_COLUMNS
        )
        if not step.is_whole_stream:
            # Calls behind the watermark are still joined, but some of their matches may have been evicted from state.
            job.set_aside(
                new_calls.filter(arrival_cutoff <= step.before), "calls", step.batch_id
            )
        buffered_calls = call_buffer.remember(new_calls, step).withColumn(
            "is_new", lit(False)
        )
        candidates = new_calls.withColumn("is_new", lit(True)).unionByName(
            buffered_calls
        )
        pairs = _pairs(
            candidates.filter(is_lure), candidates.filter(~is_lure), within_seconds
        )
        job.write_counted(pairs, output, step.batch_id, pairs=True)

    calls = job.read(source, CALL_EVENTS.schema).select(
        "record_id", "record_ts", *_CALL_ROUTE_COLUMNS
    )
    return WatermarkTracker(job).for_each_step(
        job.counting(calls, read=True), process_batch
    )


def callback_matches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored calls through :func:`match_callbacks` and return the lure-callback pairs."""
    output = create_scratch_output(spark)
    match_callbacks(Replay(spark, at_once=True), CALL_EVENTS.folder(data_dir), output)
    return output.read(
        spark,
        "lure_id bigint, callback_id bigint, foreign_address string, home_address string, delay_ms bigint",
    )


def flag_compromised_lines(
    job: StreamJob, source: Source, output: Sink, max_new_calls: int = 10
) -> Report:
    """Flag domestic lines with more than ``max_new_calls`` calls in an hour to foreign prefixes they have not called before.

    Each line's known destinations are stored in a change log under the checkpoint directory. The log is scanned
    once per closed hourly window, and only new destinations are appended.
    """
    route_keys = ["from_address", "destination"]
    window_counter = ArrivalWindowCounter(job, route_keys, clock.HOUR)
    known_routes = ChangeLog(
        f"{job.checkpoint}/destinations",
        "from_address string, destination string",
        lambda df: df,
    )
    is_outbound_international = (
        (col("direction") == OUTBOUND)
        & phone.is_home("from_address")
        & phone.is_foreign("to_address")
    )

    def process_batch(batch: DataFrame, step: Step) -> None:
        closed_windows = window_counter.advance(
            batch.filter(is_outbound_international).withColumn(
                "destination", phone.prefix("to_address")
            ),
            step,
        )
        if closed_windows is None:
            return
        with cached(
            closed_windows.withColumnRenamed("window_start", "hour_start")
        ) as hourly_counts:
            first_seen = hourly_counts.groupBy(*route_keys).agg(
                F.min("hour_start").alias("hour_start"),
                min_by("calls", "hour_start").alias("new_calls"),
            )
            with cached(
                first_seen.join(
                    known_routes.changes(job.spark, step.batch_id), route_keys, "anti"
                )
            ) as new_routes:
                known_routes.merge(new_routes.select(route_keys), step.batch_id)
                output.write_batch(
                    _find_suspicious_hours(hourly_counts, new_routes, max_new_calls),
                    step.batch_id,
                )

    calls = job.read(source, CALL_EVENTS.schema).select(*_CALL_ROUTE_COLUMNS)
    return WatermarkTracker(job).for_each_step(
        job.counting(calls, calls_abroad=is_outbound_international), process_batch
    )


def _find_suspicious_hours(
    hourly_counts: DataFrame, new_routes: DataFrame, max_new_calls: int
) -> DataFrame:
    return (
        hourly_counts.select("from_address", "hour_start", "calls")
        .unionByName(new_routes, allowMissingColumns=True)
        .groupBy("from_address", "hour_start")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("new_calls").alias("new_calls"),
            sort_array(collect_list("destination")).alias("new_prefixes"),
        )
        .filter(col("new_calls") > max_new_calls)
    )


def compromised_line_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored calls through :func:`flag_compromised_lines` and return the alerts per line and hour."""
    output = create_scratch_output(spark)
    flag_compromised_lines(Replay(spark), CALL_EVENTS.folder(data_dir), output)
    return output.read(
        spark,
        "from_address string, hour_start timestamp, calls bigint, new_calls bigint, new_prefixes array<string>",
    )
