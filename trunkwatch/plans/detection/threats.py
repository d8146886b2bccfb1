"""Alert post-processing: severity scoring, JSON serialization and LLM threat assessment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from trunkwatch.functions import alerts as alert_text
from trunkwatch.functions import clock
from trunkwatch.operators import spikes
from trunkwatch.operators.call_records import count_calls_by_prefix
from trunkwatch.operators.materialize import observe_counts
from trunkwatch.operators.models import (
    ANALYST_LIMITS,
    RESPONSE_JSON,
    Model,
    RecordedModel,
)
from trunkwatch.operators.spikes import DEFAULT_RULE, SpikeRule
from trunkwatch.session import get_parallelism
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.sources.tables import ALERT_FEED, ANALYST_REPLIES, CALL_EVENTS
from trunkwatch.streaming.job import Replay, Report, StreamJob, create_scratch_output

TIMEOUT_ANALYSIS = "TIMEOUT"
PARSE_ERROR_ANALYSIS = "Error parsing response"
UNKNOWN_LEVEL = "UNKNOWN"


def score_feed_windows(feed: DataFrame, rule: SpikeRule = DEFAULT_RULE) -> DataFrame:
    """Score each window against the baseline supplied by its producer and add a JSON ``message`` column."""
    calls = col("calls")
    upper_bound = col("upper_bound")
    return (
        feed.withColumn("threshold", col("rolling_deviation") * rule.sigmas)
        .withColumn("upper_bound", col("rolling_average") + col("threshold"))
        .withColumn("is_anomaly", (calls > rule.min_count) & (calls > upper_bound))
        .withColumn("severity", alert_text.severity(calls > upper_bound * 2))
        .withColumn("message", alert_text.build_alert_message())
    )


def publish_feed_alerts(spark: SparkSession, source: Source, output: Sink) -> Report:
    """Score the windows received from upstream detectors and publish the anomalies as JSON messages."""
    anomalies, observation = observe_counts(
        score_feed_windows(source.read(spark, ALERT_FEED.schema)).filter("is_anomaly"),
        sent=True,
    )
    output.write(anomalies, value="message")
    return observation.get


def alert_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the alert feed's anomalies and return every window with its anomaly flag, severity and message."""
    publish_feed_alerts(
        spark, ALERT_FEED.folder(data_dir), create_scratch_output(spark)
    )
    return score_feed_windows(ALERT_FEED.read(spark, data_dir)).select(
        "alert_id", "is_anomaly", "severity", "message"
    )


def alert_chat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the LLM prompt and chat request body for each alert."""
    prompts = ALERT_FEED.read(spark, data_dir).select(
        "alert_id", alert_text.prompt().alias("prompt")
    )
    return prompts.withColumn(
        "request_body", alert_text.build_chat_request(col("prompt"))
    )


def assess_alerts(alerts: DataFrame, analyst: Model) -> DataFrame:
    """Enrich each alert with the LLM's ``analysis``, the derived ``threat_level`` and the ``tokens`` used."""
    responses = analyst.ask(
        alerts,
        "alert_id",
        alert_text.build_chat_request(alert_text.prompt()),
        ANALYST_LIMITS,
    )
    has_response = ANALYST_LIMITS.answered()
    content = coalesce(
        alert_text.extract_chat_content(RESPONSE_JSON), lit(PARSE_ERROR_ANALYSIS)
    )
    threat_level = when(
        has_response, alert_text.threat_level(col("analysis"))
    ).otherwise(UNKNOWN_LEVEL)
    return (
        RESPONSE_JSON.parse(responses, only_if=has_response)
        .withColumn("analysis", when(has_response, content).otherwise(TIMEOUT_ANALYSIS))
        .withColumns(
            {
                "threat_level": threat_level,
                "tokens": alert_text.extract_chat_token_count(RESPONSE_JSON),
            }
        )
        .drop("reply", RESPONSE_JSON.parsed_name)
    )


def assess_alert_stream(
    job: StreamJob, source: Source, analyst: Model, output: Sink
) -> Report:
    """Enrich a stream of alerts, such as a detector's output, with an LLM assessment."""
    is_unanswered = col("threat_level") == UNKNOWN_LEVEL

    def enrich_batch(alerts: DataFrame, batch_id: int) -> None:
        job.write_counted(
            assess_alerts(alerts, analyst),
            output,
            batch_id,
            alerts=True,
            unanswered=is_unanswered,
        )

    return job.for_each_batch(
        job.read(source, ALERT_FEED.schema, spread=True), enrich_batch
    )


def assess_stored_calls(
    spark: SparkSession,
    source: Source,
    analyst: Model,
    output: Sink,
    rule: SpikeRule = DEFAULT_RULE,
) -> Report:
    """Run the detector over stored calls and write each alert with its LLM assessment."""
    counts = count_calls_by_prefix(
        source.read(spark, CALL_EVENTS.schema), seconds=rule.window_seconds
    )
    # Alerts are few but slow to assess, so use a fixed partition count rather than letting AQE coalesce by size.
    alerts = spikes.select_alerts(spikes.score_rolling(counts, rule=rule)).repartition(
        get_parallelism(spark), "alert_id"
    )
    assessed, observation = observe_counts(
        assess_alerts(alerts, analyst),
        alerts=True,
        unanswered=col("threat_level") == UNKNOWN_LEVEL,
    )
    output.write(assessed)
    return observation.get


def _load_recorded_analyst(spark: SparkSession, data_dir: str) -> Model:
    return RecordedModel(ANALYST_REPLIES.read(spark, data_dir), "alert_id")


def alert_threat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert feed enriched by :func:`assess_alert_stream` using recorded LLM responses."""
    output = create_scratch_output(spark)
    assess_alert_stream(
        Replay(spark),
        ALERT_FEED.folder(data_dir),
        _load_recorded_analyst(spark, data_dir),
        output,
    )
    assessed = output.read(
        spark, f"{ALERT_FEED.schema}, analysis string, threat_level string"
    )
    return assessed.select(
        "alert_id", "country_prefix", "window_end", "calls", "analysis", "threat_level"
    )


def threat_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts, distinct prefixes, calls and LLM token usage by UTC date and threat level."""
    assessed = assess_alerts(
        ALERT_FEED.read(spark, data_dir, spread=True),
        _load_recorded_analyst(spark, data_dir),
    )
    return assessed.groupBy(
        clock.utc_date("window_end").alias("alert_date"), "threat_level"
    ).agg(
        count("*").alias("alerts"),
        count_distinct("country_prefix").alias("prefixes"),
        F.sum("calls").alias("calls"),
        F.sum("tokens").alias("tokens"),
    )
