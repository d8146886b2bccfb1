"""Streaming spike detection, windowed by arrival time (from raw messages) or by event time."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, unix_seconds, when

from trunkwatch.functions import clock, phone
from trunkwatch.functions.alerts import build_alert_message
from trunkwatch.functions.strict_json import PAYLOAD
from trunkwatch.operators.lateness import ALLOWED_LATENESS_SECONDS
from trunkwatch.operators.materialize import cached
from trunkwatch.operators.spikes import DEFAULT_RULE, SpikeRule, select_alerts
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.sources.tables import CALL_EVENTS, SIP_RAW
from trunkwatch.streaming.history import RollingHistoryScorer
from trunkwatch.streaming.job import Replay, Report, StreamJob, create_scratch_output
from trunkwatch.streaming.partition_windows import PartitionWindowCounter
from trunkwatch.streaming.progress import WatermarkTracker, Step
from trunkwatch.streaming.windows import ArrivalWindowCounter

_REPLAY_IDLE_SECONDS = 60


def _publish_batch(
    job: StreamJob,
    scored_windows: DataFrame,
    alerts: Sink,
    scores: Sink | None,
    batch_id: int,
) -> None:
    with cached(scored_windows) as scored:
        if scores is not None:
            scores.write_batch(
                scored.withColumn(
                    "local_end", clock.format_standard_time("window_end")
                ),
                batch_id,
            )
        alerts.write_batch(
            select_alerts(scored).withColumn("message", build_alert_message()),
            batch_id,
            value="message",
        )
        job.tally(scored, windows=count("*"), alerts=count_if("is_anomaly"))


def detect_call_spikes(
    job: StreamJob,
    source: Source,
    output: Sink,
    unreadable: Sink | None = None,
    rule: SpikeRule = DEFAULT_RULE,
    warm_start: Source | None = None,
    direction: str | None = None,
    provider: str | None = None,
    scores: Sink | None = None,
) -> Report:
    """Publish a JSON alert when a country prefix's call count spikes in an arrival-time window.

    Messages that are not JSON objects go to the ``unreadable`` dead-letter sink. All scored windows go to ``scores``.
    ``warm_start`` is a stored detector snapshot; without it, a prefix cannot alert in its first ten windows.
    ``direction`` (exact match, e.g. 'Terminating') and ``provider`` (prefix match, e.g. 'volte') filter the calls.
    """
    window_counter = ArrivalWindowCounter(job, ["country_prefix"], rule.window_seconds)
    scorer = RollingHistoryScorer(job, rule, warm_start)
    matches_filters = (
        lit(True) if direction is None else PAYLOAD.string("direction") == direction
    )
    if provider is not None:
        matches_filters &= PAYLOAD.string("service_provider").startswith(provider)
    messages = PAYLOAD.parse(job.read(source, SIP_RAW.schema, spread=True)).select(
        "topic_partition",
        "arrived_at",
        when(matches_filters, phone.prefix(PAYLOAD.string("from_address"))).alias(
            "country_prefix"
        ),
        when(~PAYLOAD.is_object(), struct("record_id", "payload")).alias("reject"),
    )
    is_rejected = col("reject").isNotNull()
    is_foreign = phone.is_foreign("country_prefix")

    def process_batch(batch: DataFrame, step: Step) -> None:
        if unreadable is not None:
            unreadable.write_batch(
                batch.filter(is_rejected).select("reject.*"), step.batch_id
            )
        if (
            closed_windows := window_counter.advance(batch.filter(is_foreign), step)
        ) is not None:
            _publish_batch(
                job,
                scorer.score(closed_windows, step.batch_id),
                output,
                scores,
                step.batch_id,
            )

    messages = job.counting(
        messages, read=True, unreadable=is_rejected, international=is_foreign
    )
    return WatermarkTracker(job).for_each_step(messages, process_batch)


def call_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw call topic through :func:`detect_call_spikes` and return the alerts."""
    output = create_scratch_output(spark)
    detect_call_spikes(
        Replay(spark), SIP_RAW.folder(data_dir), output, create_scratch_output(spark)
    )
    return output.read(
        spark,
        "country_prefix string, window_end timestamp, calls bigint, prev_calls bigint, rolling_average double, "
        "rolling_deviation double, threshold double, upper_bound double, severity string",
    )


def score_calls_by_clock(
    job: StreamJob,
    source: Source,
    scores: Sink,
    alerts: Sink,
    rule: SpikeRule = DEFAULT_RULE,
) -> Report:
    """Publish each prefix's score for an arrival-time window as soon as the wall clock passes the window end.

    Windows close even if no later record arrives or a partition is idle, so a spike followed by no traffic
    still reaches ``alerts``. Messages that are not JSON objects are counted as ``unreadable`` in the report.
    """
    return detect_call_spikes(job, source, alerts, rule=rule, scores=scores)


def call_clock_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows scored by :func:`score_calls_by_clock` as of one minute after the last raw message arrives."""
    last_arrival_seconds = (
        SIP_RAW.read(spark, data_dir).agg(unix_seconds(F.max("arrived_at"))).first()[0]
    )
    replay_end = (
        None
        if last_arrival_seconds is None
        else datetime.fromtimestamp(last_arrival_seconds + _REPLAY_IDLE_SECONDS, UTC)
    )
    scores = create_scratch_output(spark)
    alerts = create_scratch_output(spark)
    score_calls_by_clock(
        Replay(spark, clock_until=replay_end), SIP_RAW.folder(data_dir), scores, alerts
    )
    return scores.read(
        spark,
        "country_prefix string, window_end timestamp, calls bigint, rolling_average double, upper_bound double, "
        "is_anomaly boolean, local_end string",
    )


def detect_spikes_by_record_time(
    job: StreamJob,
    source: Source,
    scores: Sink,
    alerts: Sink,
    rule: SpikeRule = DEFAULT_RULE,
    allowance_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> Report:
    """Score each prefix per event-time window and publish the scores and alerts.

    A call is dropped as late once its topic partition has advanced ``allowance_seconds`` past the end of
    its window. A window is scored once all of the topic's partitions have reached that point.
    """
    window_counter = PartitionWindowCounter(job, rule.window_seconds, allowance_seconds)
    scorer = RollingHistoryScorer(job, rule)

    def process_batch(batch: DataFrame, step: Step) -> None:
        if (closed_windows := window_counter.advance(batch, step)) is not None:
            _publish_batch(
                job,
                scorer.score(closed_windows, step.batch_id),
                alerts,
                scores,
                step.batch_id,
            )

    prefix = when(phone.is_foreign("from_address"), phone.prefix("from_address")).alias(
        "country_prefix"
    )
    calls = job.read(source, CALL_EVENTS.schema).select(
        "topic_partition", "record_id", "record_ts", prefix
    )
    return WatermarkTracker(job, "record_ts", disorder_seconds=0).for_each_step(
        calls, process_batch
    )


def call_anomaly_event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay call events through :func:`detect_spikes_by_record_time` and return all scored windows."""
    scores = create_scratch_output(spark)
    alerts = create_scratch_output(spark)
    detect_spikes_by_record_time(
        Replay(spark, at_once=True), CALL_EVENTS.folder(data_dir), scores, alerts
    )
    return scores.read(
        spark,
        "country_prefix string, window_end timestamp, calls bigint, prev_calls bigint, rolling_average double, "
        "rolling_deviation double, upper_bound double, is_anomaly boolean",
    )
