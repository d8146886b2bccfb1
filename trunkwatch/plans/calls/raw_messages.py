"""Stateless jobs that copy, classify, summarise and dead-letter raw messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, least, lit, substring, when

from trunkwatch.functions import compact_json, strict_json
from trunkwatch.functions.binding import with_column_once
from trunkwatch.functions.strict_json import PAYLOAD
from trunkwatch.functions.text import fill_template
from trunkwatch.operators.materialize import cached
from trunkwatch.operators.note_records import has_note_keys
from trunkwatch.session import get_parallelism
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.sources.tables import NOTE_MESSAGES, SIP_RAW
from trunkwatch.streaming.job import Replay, Report, StreamJob, create_scratch_output

# Template for the summary line, and default values for missing fields.
SUMMARY_TEMPLATE = "CALL: {} ({}) -> {} ({}) [Zone: {}]"
SUMMARY_DEFAULTS = {
    "from_address": "Unknown",
    "from_location": "Unknown Location",
    "to_address": "Unknown",
    "to_location": "Unknown Location",
    "capture_zone": "Unknown Zone",
}
# Template for the shorter route line. All of its fields are required.
ROUTE_TEMPLATE = "CALL: {} ({}) -> {} ({})"
ROUTE_FIELDS = ("from_address", "from_location", "to_address", "to_location")
MAX_EXCERPT_CHARS = 100
DEAD_LETTER_REASONS = (
    "empty",
    "broken_json",
    "not_json",
    "not_object",
    "missing_field",
)


def copy_messages(job: StreamJob, source: Source, output: Sink) -> Report:
    """Copy the raw call topic unchanged, repartitioning to get evenly sized files despite partition skew."""
    records = job.counting(job.read(source, SIP_RAW.schema), copied=True)
    return job.write(
        records.repartition(get_parallelism(job.spark), "record_id"),
        output,
        value="payload",
    )


def raw_message_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`copy_messages` on the raw call topic and return the copied records."""
    output = create_scratch_output(spark)
    copy_messages(Replay(spark), SIP_RAW.folder(data_dir), output)
    return output.read(spark, SIP_RAW.schema)


def classify(records: DataFrame) -> DataFrame:
    """Return one labelled ``line`` per non-null payload, with JSON minified and other text unchanged."""
    payload = col("payload")
    is_compact = col("is_compact")
    messages = records.filter(payload.isNotNull())
    flagged = with_column_once(
        messages, "is_compact", compact_json.is_flat_compact_object(payload)
    )
    minified = when(is_compact, payload).otherwise(
        compact_json.minify_json(when(~is_compact, payload))
    )
    return flagged.withColumn("json", minified).select(
        "record_id",
        col("json").isNotNull().alias("is_json"),
        coalesce(
            fill_template("JSON Message: {}", "json"),
            fill_template("String Message: {}", payload),
        ).alias("line"),
    )


def classify_messages(job: StreamJob, source: Source, output: Sink) -> Report:
    """Label every message in a mixed-format topic as JSON or plain text."""
    lines = classify(job.read(source, SIP_RAW.schema, spread=True))
    return job.write(
        job.counting(lines, messages=True, json_messages=col("is_json")),
        output,
        value="line",
    )


def message_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`classify_messages` on the raw call topic and return the labelled lines."""
    output = create_scratch_output(spark)
    classify_messages(Replay(spark), SIP_RAW.folder(data_dir), output)
    return output.read(spark, "record_id bigint, is_json boolean, line string")


def summarise_messages(records: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``summary`` of each non-null payload, plus an ``excerpt`` if it is not JSON.

    Plain text passes through. Invalid JSON that starts like an object is treated as a malformed call
    record and has a null ``kind``.
    """
    payload = col("payload")
    is_json = PAYLOAD.is_valid()
    fields = (
        coalesce(PAYLOAD.text(name, null=None), lit(default))
        for name, default in SUMMARY_DEFAULTS.items()
    )
    is_plain_text = ~strict_json.starts_like_object(payload)
    return PAYLOAD.parse(records.filter(payload.isNotNull())).select(
        "record_id",
        when(is_json, "CALL").when(is_plain_text, "NON-JSON").alias("kind"),
        when(is_json, fill_template(SUMMARY_TEMPLATE, *fields))
        .otherwise(fill_template("NON-JSON: {}", payload))
        .alias("summary"),
        when(~is_json, substring(payload, 1, MAX_EXCERPT_CHARS)).alias("excerpt"),
    )


def summarise_calls(
    job: StreamJob, source: Source, output: Sink, failure_log: Sink
) -> Report:
    """Write a summary line per call message, and log an excerpt of each message that fails to parse."""
    has_kind = col("kind").isNotNull()
    parse_failed = col("excerpt").isNotNull()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as lines:
            output.write_batch(
                lines.filter(has_kind).drop("excerpt"), batch_id, value="summary"
            )
            failure_log.write_batch(
                lines.filter(parse_failed).select("record_id", "excerpt"), batch_id
            )

    summaries = summarise_messages(job.read(source, SIP_RAW.schema, spread=True))
    return job.for_each_batch(
        job.counting(summaries, summaries=has_kind, parse_failures=parse_failed),
        process_batch,
    )


def call_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`summarise_calls` on the raw call topic and return the summaries."""
    output = create_scratch_output(spark)
    summarise_calls(
        Replay(spark), SIP_RAW.folder(data_dir), output, create_scratch_output(spark)
    )
    return output.read(spark, "record_id bigint, kind string, summary string")


def describe_routes(records: DataFrame) -> DataFrame:
    """Return each message's caller-to-callee ``route``, or an ``excerpt`` of its payload if it has none.

    No defaults are applied: ``route`` is null if the message is not JSON or lacks a required field.
    A JSON null is rendered as ``null``.
    """
    fields = [PAYLOAD.text(name) for name in ROUTE_FIELDS]
    is_complete = least(*(PAYLOAD.has(name) for name in ROUTE_FIELDS))
    return PAYLOAD.parse(records).select(
        "record_id",
        when(is_complete, fill_template(ROUTE_TEMPLATE, *fields)).alias("route"),
        when(~is_complete, substring("payload", 1, MAX_EXCERPT_CHARS)).alias("excerpt"),
    )


def list_call_routes(
    job: StreamJob, source: Source, output: Sink, failure_log: Sink
) -> Report:
    """Write the route of every complete call message, and log an excerpt of every other message."""
    is_complete = col("route").isNotNull()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as lines:
            output.write_batch(
                lines.filter(is_complete).drop("excerpt"), batch_id, value="route"
            )
            failure_log.write_batch(lines.filter(~is_complete).drop("route"), batch_id)

    routes = describe_routes(job.read(source, SIP_RAW.schema, spread=True))
    return job.for_each_batch(
        job.counting(routes, routes=is_complete, incomplete=~is_complete), process_batch
    )


def _select_rejected_records(
    records: DataFrame, topic: str, is_valid: Column
) -> DataFrame:
    payload = col("payload")
    reason = (
        when(strict_json.is_blank(payload), "empty")
        .when(PAYLOAD.is_object(), "missing_field")
        .when(PAYLOAD.is_valid(), "not_object")
        .when(strict_json.starts_like_object(payload), "broken_json")
        .otherwise("not_json")
    )
    rejected = PAYLOAD.parse(records).filter(~is_valid)
    return rejected.select(
        lit(topic).alias("topic"), "record_id", reason.alias("reason"), "payload"
    )


def build_dead_letters(calls: DataFrame, notes: DataFrame) -> DataFrame:
    """Return the invalid call and note records with their ``topic`` and rejection ``reason``."""
    rejected_calls = _select_rejected_records(calls, SIP_RAW.name, PAYLOAD.is_object())
    return rejected_calls.unionByName(
        _select_rejected_records(notes, NOTE_MESSAGES.name, has_note_keys())
    )


def route_dead_letters(
    job: StreamJob, calls: Source, notes: Source, output: Sink
) -> Report:
    """Write invalid messages from both topics to one dead-letter sink, and count them per topic and reason."""
    raw_calls = job.read(calls, SIP_RAW.schema, spread=True)
    dead_letters = build_dead_letters(
        raw_calls, job.read(notes, NOTE_MESSAGES.schema, spread=True)
    )
    metric_conditions = {
        f"{topic.name}/{reason}": (col("topic") == topic.name)
        & (col("reason") == reason)
        for topic in (SIP_RAW, NOTE_MESSAGES)
        for reason in DEAD_LETTER_REASONS
    }
    return job.write(job.counting(dead_letters, **metric_conditions), output)


def dead_letter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`route_dead_letters` and return the rejected messages."""
    output = create_scratch_output(spark)
    route_dead_letters(
        Replay(spark), SIP_RAW.folder(data_dir), NOTE_MESSAGES.folder(data_dir), output
    )
    return output.read(
        spark, "topic string, record_id bigint, reason string, payload string"
    )
