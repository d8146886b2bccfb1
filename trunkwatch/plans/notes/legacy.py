"""Audit whole-file CSV exports from the legacy note system and publish their notes keyed by account."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    lit,
    posexplode,
    size,
    transform,
    unix_millis,
)

from trunkwatch.functions import clock
from trunkwatch.functions.text import null_if_empty
from trunkwatch.operators import note_csv
from trunkwatch.operators.materialize import observe_counts
from trunkwatch.operators.note_records import (
    NOTE_KEYS,
    build_keyed_message,
    placeholder_account,
)
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.sources.tables import NOTE_EXPORT_FILES
from trunkwatch.streaming.job import Report, create_scratch_output

log = logging.getLogger(__name__)

DEFAULT_NOTE_TYPE = "SERVICE"


def _valid_notes() -> Column:
    def fill_missing_account(record: Column) -> Column:
        return record.withField(
            "can", coalesce(record["can"], placeholder_account(record["position"]))
        )

    return F.filter(
        transform("records", fill_missing_account),
        lambda note: (note["can"] != "") & (note["text"] != ""),
    )


def _build_messages(chunks: DataFrame, row_offset: Column) -> DataFrame:
    notes = chunks.select(
        "*", posexplode(_valid_notes()).alias("index", "note")
    ).select(
        "file_id",
        (row_offset + col("index") + 1).cast("long").alias("row_index"),
        "note.can",
        null_if_empty(coalesce("note.note_type", lit(DEFAULT_NOTE_TYPE))).alias(
            "note_type"
        ),
        "note.text",
        unix_millis(coalesce(clock.parse_utc(col("note.start")), "modified_at")).alias(
            "event_ms"
        ),
    )
    return notes.withColumn("message", build_keyed_message())


def _build_messages_from_chunks(chunks: DataFrame) -> DataFrame:
    running_total = F.sum("notes").over(Window.partitionBy("file_id").orderBy("piece"))
    chunk_sizes = chunks.select("file_id", "piece", size(_valid_notes()).alias("notes"))
    offsets = chunk_sizes.withColumn("notes_before", running_total - col("notes"))
    # Use a shuffle hash join with the offsets as the build side, so the chunks keep their partitioning.
    chunks_with_offsets = chunks.join(
        offsets.hint("shuffle_hash"), ["file_id", "piece"]
    )
    by_account = _build_messages(chunks_with_offsets, col("notes_before")).repartition(
        "file_id", "can"
    )
    return by_account.sortWithinPartitions("file_id", "row_index")


def build_legacy_messages(
    exports: DataFrame, encoding: str = note_csv.LEGACY_ENCODING
) -> DataFrame:
    """Build a message per valid record, numbered per file. An account's notes from a file stay ordered in one partition."""
    small_files = exports.filter(~note_csv.is_large_file())
    large_files = exports.filter(note_csv.is_large_file())
    messages = _build_messages(note_csv.read_files(small_files, encoding), lit(0))
    if large_files.isEmpty():
        return messages
    return messages.unionByName(
        _build_messages_from_chunks(
            note_csv.read_files_in_pieces(large_files, encoding)
        )
    )


def publish_legacy_notes(
    spark: SparkSession,
    source: Source,
    output: Sink,
    warnings: Sink,
    encoding: str = note_csv.LEGACY_ENCODING,
) -> Report:
    """Publish legacy notes as nested messages keyed by account, and report files with missing columns."""
    exports = source.read(spark, NOTE_EXPORT_FILES.schema, spread=True)
    missing_columns = note_csv.missing_columns().alias("missing_columns")
    invalid_files = (
        note_csv.with_file_headers(exports, encoding)
        .filter(size(missing_columns) > 0)
        .select("file_name", missing_columns)
    )
    invalid_files, warning_metrics = observe_counts(
        invalid_files, files_missing_columns=True
    )
    warnings.write(invalid_files)
    if warning_metrics.get["files_missing_columns"]:
        log.warning(
            "%d files lack a required column; see %s",
            warning_metrics.get["files_missing_columns"],
            warnings,
        )

    messages, sent_metrics = observe_counts(
        build_legacy_messages(exports, encoding), sent=True
    )
    output.write(messages, value="message", key="can")
    return {**sent_metrics.get, **warning_metrics.get}


def note_keyed_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`publish_legacy_notes` on the stored export files and return the published messages."""
    output = create_scratch_output(spark)
    publish_legacy_notes(
        spark, NOTE_EXPORT_FILES.folder(data_dir), output, create_scratch_output(spark)
    )
    note_schema = ", ".join(f"{name} string" for name in NOTE_KEYS)
    return output.read(
        spark,
        f"file_id bigint, row_index bigint, {note_schema}, event_ms bigint, message string",
    )


def audit_note_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality per legacy file: UTF-8 validity, missing columns, incomplete records and invalid dates."""

    def count_records(condition: Callable[[Column], Column]) -> Column:
        return size(F.filter("records", condition))

    def is_invalid_date(text: Column) -> Column:
        return (text != "") & clock.parse_utc(text).isNull()

    counts = {
        "records": size("records"),
        "incomplete": count_records(
            lambda record: (record["can"] == "") | (record["text"] == "")
        ),
        "bad_start": count_records(lambda record: is_invalid_date(record["start"])),
        "bad_promo_end": count_records(
            lambda record: is_invalid_date(record["promo_end"])
        ),
    }
    exports = NOTE_EXPORT_FILES.read(spark, data_dir, spread=True)
    flagged_files = exports.withColumn(
        "valid_utf8", is_valid_utf8(col("file_content").cast("string"))
    )
    small_files = flagged_files.filter(~note_csv.is_large_file())
    large_files = flagged_files.filter(note_csv.is_large_file())
    chunks = note_csv.read_files(small_files)
    if not large_files.isEmpty():
        chunks = chunks.unionByName(note_csv.read_files_in_pieces(large_files))
    by_file = chunks.groupBy(
        "file_id", "valid_utf8", note_csv.missing_columns().alias("missing_columns")
    )
    return by_file.agg(*(F.sum(count).alias(name) for name, count in counts.items()))
