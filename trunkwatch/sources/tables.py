"""Schemas of the telecom operator's tables and their locations in a data folder."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from trunkwatch.sources.endpoints import Folder
from trunkwatch.sources.files import create_scratch_folder


@dataclass(frozen=True)
class Table:
    """A table stored as ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""

    name: str
    schema: str

    def folder(self, data_dir: str) -> Folder:
        """Return the table as a ``Folder`` source."""
        return Folder(f"{data_dir}/{self.name}.parquet")

    def read(
        self, spark: SparkSession, data_dir: str, spread: bool = False
    ) -> DataFrame:
        """Read the table as a batch DataFrame. See ``Source`` for ``spread``."""
        return self.folder(data_dir).read(spark, self.schema, spread)

    def in_batches(
        self,
        spark: SparkSession,
        data_dir: str,
        columns: Sequence[str] = ("*",),
        batches: int = 3,
    ) -> Folder:
        """Return a source that streams the table in about ``batches`` micro-batches, in no particular order.

        File streams consume whole files, so if there are too few, ``columns`` are first copied into smaller files.
        """
        df = self.read(spark, data_dir).select(*columns)
        source = self.folder(data_dir)
        if len(df.inputFiles()) < batches:
            source = Folder(f"{create_scratch_folder(spark, self.name)}/files")
            df.write.option("maxRecordsPerFile", ceil(df.count() / batches)).parquet(
                source.path
            )
        file_count = len(source.read(spark, self.schema).inputFiles())
        return Folder(source.path, max_per_batch=ceil(file_count / batches))


# Decoded call records. In every topic table, record_id orders the records within a topic_partition.
# record_ts is set by the probe in capture_zone, and arrived_at is set on ingestion.
CALL_EVENTS = Table(
    "call_events",
    "record_id bigint, topic_partition int, record_ts timestamp, arrived_at timestamp, "
    "from_address string, from_country_dialing_code int, from_country_code string, from_country string, "
    "from_location string, to_address string, to_country_dialing_code int, to_country string, "
    "to_country_code string, to_location string, call_id string, capture_zone string, direction string, "
    "service_provider string",
)
# Raw messages from the call topic. The payload is usually a JSON object with the fields of a call record.
SIP_RAW = Table(
    "sip_raw",
    "record_id bigint, topic_partition int, record_ts timestamp, arrived_at timestamp, payload string",
)
# The fraud team's verdicts on foreign numbers: 'fraud', 'clean' or 'unsure'. Later reviews have higher IDs.
CALLER_REVIEWS = Table(
    "caller_reviews",
    "review_id bigint, address string, reviewed_at timestamp, verdict string",
)
# Scored windows published by detectors, each with that detector's baseline.
ALERT_FEED = Table(
    "alert_feed",
    "alert_id bigint, country_prefix string, window_end timestamp, calls bigint, prev_calls bigint, "
    "rolling_average double, rolling_deviation double",
)
# Logged LLM responses for alerts. status is null if no response was received.
ANALYST_REPLIES = Table(
    "analyst_replies",
    "reply_id bigint, alert_id bigint, elapsed_ms bigint, status int, body string",
)
# Current CSV exports of customer notes, one row per line. Line 1 is the header.
NOTE_CSV_LINES = Table(
    "note_csv_lines",
    "line_id bigint, file_name string, landed_at timestamp, line_no bigint, line_text string",
)
# Whole CSV files from the older note system, in a legacy encoding.
NOTE_EXPORT_FILES = Table(
    "note_export_files",
    "file_id bigint, file_name string, modified_at timestamp, file_content binary",
)
# Raw messages from the note topic. The payload is usually JSON with can (the account number), note_type and text.
NOTE_MESSAGES = Table(
    "note_messages",
    "record_id bigint, topic_partition int, arrived_at timestamp, record_key string, payload string",
)
# Request log of the entity model. Each request is for a message (record_id) or a CSV line (line_id).
MODEL_REPLIES = Table(
    "model_replies",
    "reply_id bigint, record_id bigint, line_id bigint, sent_at timestamp, elapsed_ms bigint, status int, "
    "body string, error_text string, model_version string",
)
# Archived customer notes. start_ts is the note's creation time.
CARE_NOTES = Table(
    "care_notes",
    "note_id bigint, can string, note_type string, note_text string, start_ts timestamp, promo_end timestamp",
)
# Labeled entity spans in archived notes. start_pos is a zero-based offset in code points.
ENTITY_SPANS = Table(
    "entity_spans",
    "note_id bigint, start_pos int, span_label string, span_text string",
)
