"""Readers for CSV note exports. Current exports are parsed line by line, legacy exports as whole files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    lit,
    lower,
    min_by,
    octet_length,
    posexplode_outer,
    split,
    struct,
    transform,
    when,
)

from trunkwatch.functions import csv_text
from trunkwatch.functions.binding import bind_once, with_column_once
from trunkwatch.functions.text import trim_controls
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.note_records import UNKNOWN_TYPE
from trunkwatch.session import get_parallelism

# Maps internal field names to the column names used in the exports.
EXPORT_COLUMNS = {
    "can": "CAN",
    "text": "cleaned_text_x",
    "note_type": "X_NOTE_TYPE",
    "start": "START_x",
    "promo_end": "PROMO_END",
}
REQUIRED = ("can", "text", "note_type")
LEGACY_ENCODING = "cp437"
LARGE_FILE_BYTES = 2**20
RECORDS_PER_PIECE = 1000


def _header_positions(header_names: Column, ignore_case: bool) -> Column:
    """Return a struct with the index of each export column in the header, or null where it is missing."""
    export_names = {
        name: export_name.lower() if ignore_case else export_name
        for name, export_name in EXPORT_COLUMNS.items()
    }

    def find_positions(header: Column) -> Column:
        return struct(
            *(
                csv_text.position(header, export_name).alias(name)
                for name, export_name in export_names.items()
            )
        )

    return bind_once(header_names, find_positions)


def missing_columns(required: tuple[str, ...] = REQUIRED) -> Column:
    """Return the export names of the required columns missing from a row's ``header``."""
    missing_names = (
        when(col("header")[name].isNull(), EXPORT_COLUMNS[name]) for name in required
    )
    return array_compact(array(*missing_names))


def parse_line_headers(lines: DataFrame) -> SkewSafeLookup:
    """Parse each file's ``header``. Names are trimmed and matched case-insensitively, but quotes are not removed."""
    header_names = transform(split(lower("line_text"), ","), trim_controls)
    header = min_by(_header_positions(header_names, ignore_case=True), "line_id").alias(
        "header"
    )
    return SkewSafeLookup(
        lines.filter(col("line_no") == 1).groupBy("file_name").agg(header),
        ["file_name"],
    )


def read_lines_by_header(lines: DataFrame, headers: SkewSafeLookup) -> DataFrame:
    """Parse data lines into ``can``, ``note_type`` and ``text``, with a rejection ``reason`` for invalid lines."""
    joined_df = headers.join(
        lines.filter(col("line_no") != 1), spread_by="line_id", how="left"
    )

    def extract_fields(fields: Column) -> Column:
        return struct(
            *(
                trim_controls(get(fields, col("header")[name])).alias(name)
                for name in REQUIRED
            )
        )

    parsed_df = with_column_once(
        joined_df,
        "_note",
        bind_once(csv_text.split_line(col("line_text")), extract_fields),
    )
    can = col("_note.can")
    text = col("_note.text")
    reason = (
        when(col("header.can").isNull() | col("header.text").isNull(), "bad_header")
        .when(trim_controls(col("line_text")) == "", "blank")
        .when(can.isNull() | text.isNull(), "short")
        .when(can == "", "empty_can")
        .when(text == "", "empty_text")
    )
    note_type = coalesce("_note.note_type", lit(UNKNOWN_TYPE))
    return parsed_df.withColumns(
        {"can": can, "note_type": note_type, "text": text, "reason": reason}
    ).drop("_note")


def read_lines_by_position(lines: DataFrame) -> DataFrame:
    """Parse each line's first three fields, untrimmed, as ``can``, ``note_type`` and ``text``.

    Any line starting with 'CAN' is skipped as a header, including data for an account such as 'CAN_000001'.
    """
    data_df = lines.filter(~col("line_text").startswith(EXPORT_COLUMNS["can"]))
    fields = col("_fields")
    note_columns = {
        "can": fields[0],
        "note_type": coalesce(get(fields, 1), lit(UNKNOWN_TYPE)),
        "text": coalesce(get(fields, 2), lit("")),
    }
    return (
        data_df.withColumn("_fields", csv_text.split_line(col("line_text")))
        .withColumns(note_columns)
        .drop("_fields")
    )


def with_file_headers(
    exports_df: DataFrame, encoding: str = LEGACY_ENCODING
) -> DataFrame:
    """Add each file's decoded ``csv`` text and its ``header``. Column names must match exactly."""
    decoded_df = with_column_once(
        exports_df, "csv", csv_text.decode(col("file_content"), encoding)
    )
    header_names = csv_text.fields(csv_text.first_record(col("csv")))
    return with_column_once(
        decoded_df, "header", _header_positions(header_names, ignore_case=False)
    )


def _with_records(chunks_df: DataFrame) -> DataFrame:
    def extract_fields(fields: Column) -> Column:
        def get_field(position: Column) -> Column:
            return when(position.isNotNull(), coalesce(get(fields, position), lit("")))

        return struct(
            *(get_field(col("header")[name]).alias(name) for name in EXPORT_COLUMNS)
        )

    def parse_record(record: Column, index: Column) -> Column:
        return bind_once(csv_text.fields(record), extract_fields).withField(
            "position", col("piece") * RECORDS_PER_PIECE + index - 1
        )

    records_with_header = transform(csv_text.records(col("csv")), parse_record)
    return chunks_df.withColumn(
        "records", F.filter(records_with_header, lambda record: record["position"] >= 0)
    ).drop("csv")


def is_large_file() -> Column:
    """Return whether a file is large enough that it should be read with :func:`read_files_in_pieces`."""
    return octet_length("file_content") > LARGE_FILE_BYTES


def read_files(exports_df: DataFrame, encoding: str = LEGACY_ENCODING) -> DataFrame:
    """Add each file's ``header`` and its ``records`` in order, without a shuffle.

    Each record is a struct of its zero-based ``position`` in the file and the export columns. A field
    is empty if the record is too short, and null if the file has no such column.
    """
    return _with_records(
        with_file_headers(exports_df, encoding).withColumn("piece", lit(0))
    )


def read_files_in_pieces(
    exports_df: DataFrame, encoding: str = LEGACY_ENCODING
) -> DataFrame:
    """Like :func:`read_files`, but return one row per file chunk (``piece``), repartitioned for parallel parsing."""
    chunks = posexplode_outer(
        csv_text.split_into_chunks(col("csv"), RECORDS_PER_PIECE)
    ).alias("piece", "csv")
    chunks_df = with_file_headers(exports_df, encoding).select(
        *exports_df.columns, "header", chunks
    )
    repartitioned_df = chunks_df.fillna({"piece": 0, "csv": ""}).repartition(
        get_parallelism(exports_df.sparkSession), "file_id", "piece"
    )
    return _with_records(repartitioned_df)
