"""Parse and serialize note messages, and extract entity mentions from archived notes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    format_string,
    lit,
    lower,
    regexp_substr,
    struct,
    to_json,
    trim,
    unix_millis,
    upper,
    when,
)

from trunkwatch.functions.strict_json import PAYLOAD
from trunkwatch.functions.text import null_if_empty

NOTE_KEYS = ("can", "note_type", "text")
UNKNOWN_TYPE = "UNKNOWN"
KEYED_SOURCE = "csv_generator"


def has_note_keys() -> Column:
    """Return whether the parsed ``PAYLOAD`` has the account, type and text keys. Null values count as present."""
    return PAYLOAD.has("can") & PAYLOAD.has("note_type") & PAYLOAD.has("text")


def _parse_event_ms() -> Column:
    """Parse ``timestamp`` as an integer, quoted or not. Fall back to the arrival time if missing, or 0 if invalid."""
    quoted_ms = regexp_substr(
        PAYLOAD.string("timestamp"), lit(r"\A-?[0-9]+\z")
    ).try_cast("long")
    fallback_ms = when(PAYLOAD.has("timestamp"), 0).otherwise(unix_millis("arrived_at"))
    return coalesce(PAYLOAD.integer("timestamp"), quoted_ms, fallback_ms)


def parse_notes(records_df: DataFrame) -> DataFrame:
    """Parse each ``payload`` into typed columns, with a ``readable`` flag for notes that have the required keys."""
    fields = {
        "readable": has_note_keys(),
        "can": PAYLOAD.text("can"),
        "note_type": PAYLOAD.text("note_type", null=UNKNOWN_TYPE),
        "text": PAYLOAD.text("text"),
        "event_ms": _parse_event_ms(),
        "source": PAYLOAD.string("metadata.source"),
        "row_index": PAYLOAD.integer("metadata.row_index"),
        "generation_time": PAYLOAD.integer("metadata.generation_time"),
    }
    return PAYLOAD.parse(records_df).withColumns(fields).drop(PAYLOAD.parsed_name)


def build_keyed_message() -> Column:
    """Serialize a note, with its ``event_ms`` and ``row_index``, in the keyed producer's JSON format."""
    metadata = struct(
        lit(KEYED_SOURCE).alias("source"),
        "row_index",
        unix_millis(current_timestamp()).alias("generation_time"),
    )
    message = struct(
        *NOTE_KEYS, col("event_ms").alias("timestamp"), metadata.alias("metadata")
    )
    return to_json(message, {"ignoreNullFields": "false"})


def placeholder_account(number: Column) -> Column:
    """Format a placeholder account number for a note that has none."""
    return format_string("CAN_%06d", number)


def known_type() -> Column:
    """Return an archived note's type, trimmed and uppercased, or null if it is missing or blank."""
    return null_if_empty(upper(trim("note_type")))


def mentions(spans_df: DataFrame, *labels: str) -> DataFrame:
    """Return the distinct ``note_id``, ``label`` and lowercased ``entity`` of the spans with the given labels."""
    filtered_df = spans_df.filter(col("span_label").isin(*labels))
    entity = lower("span_text").alias("entity")
    return filtered_df.select(
        "note_id", col("span_label").alias("label"), entity
    ).distinct()
