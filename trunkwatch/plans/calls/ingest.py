"""Parse and deduplicate call messages into records for storage, aggregation and fraud review."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from trunkwatch.functions import clock
from trunkwatch.operators.call_records import CALL_FIELDS, international, parse_calls
from trunkwatch.operators.materialize import (
    SHORT_LIVED_CACHE_SETTINGS,
    cached,
    observe_counts,
    materialize,
)
from trunkwatch.session import default_settings
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.sources.tables import CALL_EVENTS, SIP_RAW
from trunkwatch.streaming.job import Replay, Report, StreamJob, create_scratch_output
from trunkwatch.streaming.progress import WatermarkTracker, Step
from trunkwatch.streaming.repeats import StreamDeduplicator


def ingest_calls(
    spark: SparkSession, source: Source, output: Sink, quarantine: Sink
) -> Report:
    """Parse raw call messages into typed records, and quarantine those that are not JSON objects.

    Raises ``RuntimeError`` if the accepted and quarantined counts do not add up to the source count.
    """
    records = source.read(spark, SIP_RAW.schema, spread=True)
    is_valid = col("readable")
    parsed = parse_calls(records).withColumn("payload", when(~is_valid, col("payload")))
    with default_settings(spark, SHORT_LIVED_CACHE_SETTINGS), cached(
        parsed
    ) as messages:
        calls, ingest_metrics = observe_counts(messages, read=True, accepted=is_valid)
        output.write(calls.filter(is_valid).drop("readable", "payload"))
        rejected, quarantine_metrics = observe_counts(
            messages.filter(~is_valid).select(records.columns), quarantined=True
        )
        quarantine.write(rejected)
    report = {**ingest_metrics.get, **quarantine_metrics.get}
    if report["accepted"] + report["quarantined"] != report["read"]:
        raise RuntimeError(f"call records went missing or were doubled: {report}")
    return report


def call_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`ingest_calls` on the raw call topic and return the typed call records."""
    output = create_scratch_output(spark)
    ingest_calls(spark, SIP_RAW.folder(data_dir), output, create_scratch_output(spark))
    return output.read(spark, CALL_EVENTS.schema).select(
        "record_id", "record_ts", *CALL_FIELDS
    )


def drop_repeated_calls(
    job: StreamJob, source: Source, output: Sink, gap_seconds: int = clock.HOUR
) -> Report:
    """Deduplicate calls by ``call_id``, since probes resend calls and two zones may capture the same call."""
    deduplicator = StreamDeduplicator(job, "call_id", gap_seconds)

    def process_batch(batch: DataFrame, step: Step) -> None:
        if (deduplicated := deduplicator.first_copies(batch, step)) is not None:
            output.write_batch(deduplicated, step.batch_id)

    # Materialize each batch instead of caching it, since every pass but the last reads only three of its many columns.
    calls = job.counting(job.read(source, CALL_EVENTS.schema), read=True)
    return WatermarkTracker(job).for_each_step(
        calls, process_batch, hold=lambda batch: nullcontext(materialize(batch))
    )


def call_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`drop_repeated_calls` and return the deduplicated calls."""
    output = create_scratch_output(spark)
    drop_repeated_calls(Replay(spark), CALL_EVENTS.folder(data_dir), output)
    deduplicated = output.read(spark, CALL_EVENTS.schema)
    return deduplicated.select(
        "record_id",
        "call_id",
        "from_address",
        "to_address",
        "capture_zone",
        "record_ts",
    )


def international_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every international call with its prefix and its arrival time in the operator's time zone."""
    return international(CALL_EVENTS.read(spark, data_dir)).select(
        "record_id",
        "country_prefix",
        "from_address",
        "to_address",
        "call_id",
        clock.local_time_text("arrived_at").alias("local_time"),
        clock.local_date("arrived_at").alias("local_date"),
    )
