"""Latency, load and failure metrics for the entity model, computed from its request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    stack,
    struct,
    try_subtract,
    unix_micros,
    unix_millis,
    when,
)

from trunkwatch.functions import clock
from trunkwatch.functions.entities import LABELS
from trunkwatch.functions.strict_json import PAYLOAD
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import materialize
from trunkwatch.operators.models import (
    RESPONSE_JSON,
    HTTP_OK,
    MESSAGE_LIMITS,
    OUTCOMES,
    with_reply_struct,
)
from trunkwatch.operators.ordered import OrderedRows
from trunkwatch.operators.ranking import latency_percentiles
from trunkwatch.sources.tables import MODEL_REPLIES, NOTE_MESSAGES

_HEALTH_WINDOW_SECONDS = 5 * clock.MINUTE
_PROGRESS_INTERVAL = 100


def _read_parsed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return MESSAGE_LIMITS.parse_good_answers(
        with_reply_struct(MODEL_REPLIES.read(spark, data_dir, spread=True))
    )


def inference_health_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by outcome per five-minute window, with mean successful latency and overall max latency."""
    elapsed = col("elapsed_ms")
    outcome = col("outcome")
    replies = _read_parsed_replies(spark, data_dir).withColumn(
        "outcome", MESSAGE_LIMITS.outcome()
    )
    return replies.groupBy(
        clock.window_start("sent_at", _HEALTH_WINDOW_SECONDS).alias("window_start")
    ).agg(
        count("*").alias("requests"),
        *(count_if(outcome == name).alias(name) for name in OUTCOMES),
        avg(when(outcome == "ok", elapsed)).alias("avg_ok_ms"),
        F.max(elapsed).alias("max_ms"),
    )


def inference_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency of HTTP 200 replies per model version and UTC day."""
    replies = MODEL_REPLIES.read(spark, data_dir).filter(col("status") == HTTP_OK)
    return replies.groupBy(
        "model_version", clock.utc_date("sent_at").alias("sent_date")
    ).agg(
        count("*").alias("replies"),
        F.max("elapsed_ms").alias("max_ms"),
        *latency_percentiles(col("elapsed_ms")),
    )


def inference_peak_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent requests per hour, for sizing the model service.

    Each request emits +1 when it is sent and -1 when it ends. The running sum of these deltas
    over the whole timeline is computed in parallel slices.
    """
    ended_at = clock.add_millis("sent_at", greatest("elapsed_ms", lit(0)))
    start_end_events = stack(lit(2), "sent_at", lit(1), ended_at, lit(-1)).alias(
        "at", "change"
    )
    deltas = MODEL_REPLIES.read(spark, data_dir).select("reply_id", start_end_events)
    # On equal timestamps, end events sort first, so the sum peaks at the correct value after the last start event.
    timeline = OrderedRows(
        deltas, [], [unix_micros("at"), col("change"), col("reply_id")]
    )
    start_events = timeline.with_running_sums(in_flight=col("change")).filter(
        col("change") > 0
    )
    peak = F.min(struct((-col("in_flight")).alias("negated"), "at"))
    hourly = start_events.groupBy(
        clock.window_start("at", clock.HOUR).alias("hour_start")
    ).agg(
        count("*").alias("requests"),
        F.max("in_flight").alias("peak_in_flight"),
        peak["at"].alias("peak_at"),
    )
    return hourly.withColumn(
        "over_capacity", col("peak_in_flight") > MESSAGE_LIMITS.max_in_flight
    )


def _get_message_start_times(messages: DataFrame) -> DataFrame:
    """Return each message's start time: its integer payload timestamp, falling back to its arrival time."""
    start_ms = coalesce(PAYLOAD.integer("timestamp"), unix_millis("arrived_at"))
    return PAYLOAD.parse(messages).select(
        "record_id", "topic_partition", start_ms.alias("origin")
    )


def inference_running_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean, latest and end-to-end latency at each topic partition's every 100th and final valid reply."""
    start_times = SkewSafeLookup(
        _get_message_start_times(NOTE_MESSAGES.read(spark, data_dir, spread=True)),
        ["record_id"],
    )
    replies = _read_parsed_replies(spark, data_dir).filter(
        col("record_id").isNotNull() & RESPONSE_JSON.is_valid()
    )
    if not start_times.is_small:
        # With a large lookup, the join samples the replies for hot keys. Materialize to avoid parsing them twice.
        replies = materialize(
            replies.select("record_id", "reply_id", "sent_at", "elapsed_ms")
        )
    finished_at = clock.add_millis("sent_at", col("elapsed_ms"))
    latencies = materialize(
        start_times.join(replies, spread_by="reply_id").select(
            "topic_partition",
            "reply_id",
            unix_micros(finished_at).alias("finished"),
            col("elapsed_ms").alias("last_ms"),
            try_subtract(unix_millis(finished_at), "origin").alias("e2e_ms"),
        )
    )
    ordered = OrderedRows(
        latencies, ["topic_partition"], [col("finished"), col("reply_id")]
    )
    running_totals = ordered.with_running_sums(
        processed=lit(1), total_ms=col("last_ms")
    )
    partition_counts = SkewSafeLookup(
        latencies.groupBy("topic_partition").count(), ["topic_partition"]
    )
    processed = col("processed")
    return (
        partition_counts.join(running_totals, spread_by="reply_id")
        .filter((processed % _PROGRESS_INTERVAL == 0) | (processed == col("count")))
        .withColumn("avg_ms", clock.floor_div(col("total_ms"), processed))
        .select(
            "topic_partition", "processed", "reply_id", "avg_ms", "last_ms", "e2e_ms"
        )
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare valid reply counts, mean latency and entity counts per model version and label."""
    entity_counts = _read_parsed_replies(spark, data_dir).withColumns(
        {label: RESPONSE_JSON.size(label) for label in LABELS}
    )
    label_stats = (
        struct(
            lit(label).alias("label"),
            F.sum(label).alias("entities"),
            count_if(col(label) > 0).alias("with_entity"),
        )
        for label in LABELS
    )
    version_stats = entity_counts.groupBy("model_version").agg(
        count("*").alias("requests"),
        count_if(RESPONSE_JSON.is_valid()).alias("good"),
        avg(when(RESPONSE_JSON.is_valid(), col("elapsed_ms"))).alias("avg_good_ms"),
        array(*label_stats).alias("labels"),
    )
    return version_stats.select("*", inline("labels")).select(
        "model_version",
        "label",
        "requests",
        "good",
        "avg_good_ms",
        "entities",
        "with_entity",
    )
