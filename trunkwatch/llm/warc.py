"""Write WARC archives with deduplicated payloads, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each task
therefore only reports candidate offsets and where their successor chains lead. The real records are
those reachable from the start of the file, which pointer jumping finds in O(log n) iterations.
"""

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    least,
    lit,
    lpad,
    octet_length,
    replace,
    sequence,
    sha1,
    substring,
    transform,
    translate,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trunkwatch.llm.frames import fingerprint
from trunkwatch.llm.warc_format import BLANK_LINE, open_range, parse_record
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import materialize, materialize_with_metrics
from trunkwatch.session import get_parallelism

RECORD_SCHEMA = "file string, offset long, fields map<string,string>, http_fields map<string,string>, payload binary"

_LINK_SCHEMA = "file string, offset long, successor long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class CorruptArchiveError(ValueError):
    """Raised when the chain of valid records ends before the end of a file."""


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase Base32, as used in WARC. Every 10 hex digits map to 8 characters."""

    def to_base32(sha1_hex: Column) -> Column:
        return concat(
            *(
                lpad(conv(substring(sha1_hex, pos, 10), 16, 32), 8, "0")
                for pos in range(1, 40, 10)
            )
        )

    encoded = transform(array(sha1(payload)), to_base32)[0]
    return translate(
        encoded, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _build_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header including its terminating blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))


def _build_record(captured_at: datetime, content_type: str) -> Column:
    page_id, original_id = (
        url_encode(col(name).cast("string")) for name in ("id", "original_id")
    )
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(page_id)
    length = octet_length("payload")

    def build_record_id(id_col: Column) -> Column:
        return concat(lit("<urn:page:"), concat_ws(":", id_col, "digest"), lit(">"))

    http_header = _build_header(
        "HTTP/1.1 200 OK", {"Content-Type": content_type, "Content-Length": length}
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id(original_id)),
        "Page-ID": page_id,
        "Refers-To-Page-ID": when(is_revisit, original_id),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(
        concat(_build_header("WARC/1.1", fields), http_header).cast("binary"), body
    )


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    content_type: str = "text/html; charset=utf-8",
) -> None:
    """Write one record per page to the new directory ``path``, with one uncompressed archive per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID
    becomes a response record and the others become revisit records. IDs are stored in the ``Page-ID`` and
    ``Refers-To-Page-ID`` fields. Spark's file committer publishes the archives, so task retries do not
    produce duplicate records.

    The payload may be text (written as UTF-8) or binary; null is treated as empty. A null URL becomes
    ``about:blank``, and line breaks in URLs are percent-encoded. All rows sharing the smallest ID are
    written as responses. A page with a null ID is a revisit if an identical page has an ID, and a response
    otherwise. Other columns are ignored, and an empty input produces a directory with no records.
    """
    target_uri = coalesce(col(url_col), lit("about:blank"))
    for line_break, escape in (("\r", "%0D"), ("\n", "%0A")):
        target_uri = replace(target_uri, lit(line_break), lit(escape))
    content = coalesce(col(payload_col).cast("binary"), lit(b""))
    # Compare payloads by SHA-256, since pages with colliding SHA-1 digests exist on the web.
    df = pages.select(
        col(id_col).alias("id"),
        target_uri.alias("url"),
        content.alias("payload"),
        fingerprint(content).alias("key"),
    )
    duplicates = (
        df.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(F.min("id").alias("original_id"), count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    joined = SkewSafeLookup(duplicates, ["key"]).join(
        df.withColumn("spread", xxhash64("id", "url")), "spread", how="left"
    )
    records = joined.withColumn("digest", payload_digest(col("payload"))).select(
        _build_record(captured_at, content_type)
    )
    # The text writer emits a string's bytes without validation, and its line separator terminates each record.
    records.toDF("record").select(col("record").cast("string")).write.text(
        path, "none", BLANK_LINE.decode()
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values(), strict=True)


def _find_candidate_links(splits: DataFrame) -> DataFrame:
    """Link each candidate record to the first offset in its successor chain that is not a candidate in its split."""
    schema = to_arrow_schema(StructType.fromDDL(_LINK_SCHEMA))

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, end in _rows(batches):
            with open_range(file, start, end) as split:
                links = split.candidates()
            for offset in reversed(links):
                links[offset] = links.get(links[offset], links[offset])
            yield pa.record_batch(
                [[file] * len(links), list(links), list(links.values())], schema=schema
            )

    return splits.mapInArrow(scan_splits, _LINK_SCHEMA)


def _filter_reachable_links(links: DataFrame, max_chain_length: int) -> DataFrame:
    """Return the links reachable from offset 0, using pointer jumping to double the jump distance each iteration."""
    join_keys = ["file", "offset"]
    is_first = col("offset") == 0

    def get_targets(df: DataFrame) -> DataFrame:
        return df.select(
            "file", col("successor").alias("offset"), lit(True).alias("is_target")
        ).distinct()

    if max_chain_length == 1:
        return links.where(is_first)
    entry_links = links.join(get_targets(links), join_keys, "left").where(
        is_first | col("is_target")
    )
    state = materialize(
        entry_links.drop("is_target").withColumns(
            {"jump": col("successor"), "reached": is_first}
        )
    )
    for _ in range((max_chain_length - 1).bit_length()):
        jump_targets = get_targets(
            state.where("reached").withColumn("successor", col("jump"))
        )
        next_jumps = state.select(
            "file", col("offset").alias("jump"), col("jump").alias("doubled")
        )
        joined = state.join(jump_targets, join_keys, "left").join(
            next_jumps, ["file", "jump"], "left"
        )
        is_reached = (col("reached") | col("is_target").isNotNull()).alias("reached")
        state = materialize(
            joined.select(
                *join_keys, "successor", col("doubled").alias("jump"), is_reached
            )
        )
    return state.where("reached").select(*join_keys, "successor")


def _validate_archives(archives: DataFrame, ranges: DataFrame) -> None:
    verified_offsets = ranges.groupBy("file").agg(F.max("successor").alias("verified"))
    corrupt = (
        archives.join(verified_offsets, "file", "left")
        .fillna(0)
        .where(col("verified") < col("length"))
    )
    if example := corrupt.first():
        raise CorruptArchiveError(
            f"{example.file} has no whole record at byte {example.verified} of {example.length}"
        )


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 2**24, allow_damage: bool = False
) -> DataFrame:
    """Read all archives at ``path``, uncompressed or gzipped per record, into a DataFrame with ``RECORD_SCHEMA``.

    Files are read in splits, so a task holds ``split_bytes`` plus one record regardless of file size,
    and only offsets are shuffled. Tasks open files through Arrow, which supports mounted directories, HDFS,
    S3, GCS and Azure. Field names are lowercased, and the last value is kept for duplicate names.

    An empty file or directory yields no records. A truncated or corrupt file raises :class:`CorruptArchiveError`,
    unless ``allow_damage`` is set, in which case the records before the corruption are returned.
    """
    listing = (
        spark.read.format("binaryFile")
        .load(path)
        .select(col("_metadata.file_path").alias("file"), "length")
    )
    archives, metrics = materialize_with_metrics(
        listing.where(col("length") > 0), longest=F.max("length")
    )
    splits = (
        archives.withColumn(
            "start", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
        )
        .select(
            "file", "start", least(col("start") + split_bytes, "length").alias("end")
        )
        .repartition(get_parallelism(spark), "file", "start")
    )
    ranges = _filter_reachable_links(
        materialize(_find_candidate_links(splits)),
        metrics["longest"] // split_bytes + 1,
    )
    if not allow_damage:
        _validate_archives(archives, ranges)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, end in _rows(batches):
            with open_range(file, start, end) as byte_range:
                records = [
                    (file, offset, *parse_record(record))
                    for offset, record in byte_range.records()
                ]
            yield pa.record_batch(list(zip(*records, strict=True)), schema=schema)

    return ranges.repartition(get_parallelism(spark), "file", "offset").mapInArrow(
        read_ranges, RECORD_SCHEMA
    )
