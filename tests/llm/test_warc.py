import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest

from tests.llm.samples import collect_sorted
from trunkwatch.llm import queries
from trunkwatch.llm.warc import CorruptArchiveError, read_archives, write_archives

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 3, 5, 12, tzinfo=UTC)


def record(block, extra_headers=b""):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (extra_headers, len(block), block)
    )


def get_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_payloads(spark, path, **options):
    return [
        row.payload
        for row in collect_sorted(read_archives(spark, str(path), **options), "offset")
    ]


def test_sample_pages_round_trip(spark, sample_dir):
    pages = collect_sorted(spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id")
    rows = collect_sorted(queries.archived_pages(spark, sample_dir), "page_id")
    assert [row[:3] for row in rows] == [
        (page.page_id, *get_length_and_digest(page.html)) for page in pages
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_duplicate_payloads_become_revisit_records_of_smallest_page_id(spark, tmp_path):
    nested_html = "é\r\n\r\n" + record(b"quoted").decode()
    long_html = "x" * 3_000_000
    expected = [
        (1, None, "response", None),
        (2, "", "revisit", 1),
        (3, nested_html, "response", None),
        (3, nested_html, "response", None),
        (4, long_html, "response", None),
        (9, nested_html, "revisit", 3),
        (None, long_html, "revisit", 4),
    ]
    urls = [
        None,
        "http://a/\r\n\r\nContent-Length: 0",
        "",
        "",
        "http://a/" + "é" * 9000,
        "b",
        "c",
    ]
    pages = [
        (page_id, url, html, "clash")
        for (page_id, html, *_), url in zip(expected, urls, strict=True)
    ]
    spark.createDataFrame(pages[::-1], f"{PAGE_SCHEMA}, payload string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    rows = collect_sorted(queries.archived_pages(spark, str(tmp_path)), "page_id")
    assert list(map(tuple, rows)) == [
        (page_id, *get_length_and_digest(html), *rest)
        for page_id, html, *rest in expected
    ]


def test_binary_payloads_round_trip_and_small_ones_are_not_deduplicated(
    spark, tmp_path
):
    payloads = [b"\xff\x00", b"\xff\x00", bytes(range(256)), bytes(range(256))]
    page_rows = [(page_id, "u", payload) for page_id, payload in enumerate(payloads)]
    pages = spark.createDataFrame(page_rows, "page_id long, url string, html binary")
    write_archives(pages.coalesce(1), str(tmp_path / "a b"), NOON, min_revisit_bytes=3)
    rows = collect_sorted(read_archives(spark, str(tmp_path / "a b")), "offset")
    assert [row.payload for row in rows] == [*payloads[:3], b""]
    assert rows[3].fields["warc-refers-to"] == rows[2].fields["warc-record-id"]
    assert rows[3].fields["warc-date"] == "2025-03-05T12:00:00Z"


@pytest.mark.parametrize(
    ("is_gzipped", "split_bytes"),
    [(False, 61), (False, 700), (False, 2**20), (True, 300)],
)
def test_records_embedded_in_payloads_are_ignored_regardless_of_split_boundaries(
    spark, tmp_path, is_gzipped, split_bytes
):
    def maybe_gzip(data):
        return gzip.compress(data, compresslevel=0) if is_gzipped else data

    # The last embedded record ends at the same offset as its enclosing record, so a real record follows it.
    blocks = [
        b"first",
        maybe_gzip(record(b"inner")) * 9,
        b"",
        b"WARC/1.1 \x1f\x8b\x08",
        record(b"rejoins")[:-4],
        b"last",
    ]
    (tmp_path / "one.warc").write_bytes(
        b"".join(maybe_gzip(record(block, b"Note: a\r\n b\r\n")) for block in blocks)
    )
    assert read_payloads(spark, tmp_path, split_bytes=split_bytes) == blocks


def test_corrupt_archive_raises_or_is_read_up_to_corrupt_record(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(b"cut short")[:-7] + record(b"unreachable")
    )
    with pytest.raises(CorruptArchiveError, match=f"at byte {len(record(b'whole'))} "):
        read_payloads(spark, tmp_path)
    assert read_payloads(spark, tmp_path, allow_damage=True) == [b"whole"]


def test_empty_input_returns_no_records(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0
