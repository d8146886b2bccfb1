"""Publish notes from CSV exports as JSON messages and quarantine rejected lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    pmod,
    size,
    struct,
    to_json,
    unix_millis,
)

from trunkwatch.operators import note_csv
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import cached, observe_counts
from trunkwatch.operators.note_records import NOTE_KEYS
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.sources.tables import NOTE_CSV_LINES
from trunkwatch.streaming.changes import ChangeLog
from trunkwatch.streaming.job import Report, StreamJob, create_scratch_output

log = logging.getLogger(__name__)


def _build_messages(lines: DataFrame, headers: SkewSafeLookup) -> DataFrame:
    notes = note_csv.read_lines_by_header(lines, headers).filter(col("reason").isNull())
    message = to_json(
        struct(*NOTE_KEYS, unix_millis(current_timestamp()).alias("timestamp"))
    )
    return notes.select("line_id", *NOTE_KEYS, message.alias("message"))


def publish_notes(
    spark: SparkSession, source: Source, output: Sink, bad_files: Sink
) -> Report:
    """Publish every line that has an account and note text, and report files whose header is missing either column."""
    lines = source.read(spark, NOTE_CSV_LINES.schema, spread=True)
    headers = note_csv.parse_line_headers(lines)
    missing_columns = note_csv.missing_columns(("can", "text"))
    invalid_files = headers.table.filter(size(missing_columns) > 0).select(
        "file_name", missing_columns.alias("missing_columns")
    )
    invalid_files, file_metrics = observe_counts(invalid_files, bad_files=True)
    bad_files.write(invalid_files)
    if file_metrics.get["bad_files"]:
        log.warning(
            "%d files lack a required column; see %s",
            file_metrics.get["bad_files"],
            bad_files,
        )

    messages, sent_metrics = observe_counts(_build_messages(lines, headers), sent=True)
    output.write(messages, value="message")
    return {**sent_metrics.get, **file_metrics.get}


def build_published_note_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`publish_notes` on the stored CSV lines and return the published messages."""
    output = create_scratch_output(spark)
    publish_notes(
        spark, NOTE_CSV_LINES.folder(data_dir), output, create_scratch_output(spark)
    )
    return output.read(
        spark,
        "line_id bigint, can string, note_type string, text string, message string",
    )


def publish_note_stream(
    job: StreamJob, source: Source, topic: Sink, topic_partitions: int = 16
) -> Report:
    """Publish export lines as they arrive, buffering each in checkpointed state until its file's header is available.

    If ``topic`` is a folder, it is written with the note topic's schema, using line IDs as record IDs and
    ``topic_partitions`` partitions, so that the enrichment job can read it.
    """
    header_log = ChangeLog(
        f"{job.checkpoint}/headers", NOTE_CSV_LINES.schema, lambda df: df
    )
    pending_lines = job.state("lines_without_header", NOTE_CSV_LINES.schema)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.unionByName(pending_lines.read(before=batch_id))) as lines:
            header_log.merge(lines.filter(col("line_no") == 1), batch_id)
            header_lines = header_log.changes(lines.sparkSession)
            headers = note_csv.parse_line_headers(
                header_lines.join(
                    lines.select("file_name").distinct(), "file_name", "semi"
                )
            )
            pending_lines.commit(
                batch_id, headers.join(lines, spread_by="line_id", how="anti")
            )
            records = _build_messages(lines, headers).select(
                col("line_id").alias("record_id"),
                pmod(F.hash("line_id"), lit(topic_partitions)).alias("topic_partition"),
                current_timestamp().alias("arrived_at"),
                col("message").alias("payload"),
            )
            topic.write_batch(records, batch_id, value="payload")

    return job.for_each_batch(
        job.counting(job.read(source, NOTE_CSV_LINES.schema, spread=True), lines=True),
        publish_batch,
    )


def quarantine_rejected_lines(
    spark: SparkSession, source: Source, quarantine: Sink
) -> Report:
    """Quarantine each rejected line unchanged, with its rejection reason, so that the exports can be repaired."""
    lines = source.read(spark, NOTE_CSV_LINES.schema, spread=True)
    validated_lines = note_csv.read_lines_by_header(
        lines, note_csv.parse_line_headers(lines)
    )
    rejected_lines, metrics = observe_counts(
        validated_lines.select(*lines.columns, "reason").dropna(subset="reason"),
        rejected=True,
    )
    quarantine.write(rejected_lines, value="line_text")
    return metrics.get


def note_csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`quarantine_rejected_lines` on the stored CSV lines and return the quarantined lines."""
    quarantine = create_scratch_output(spark)
    quarantine_rejected_lines(spark, NOTE_CSV_LINES.folder(data_dir), quarantine)
    return quarantine.read(
        spark, "line_id bigint, file_name string, line_no bigint, reason string"
    )
