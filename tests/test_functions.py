"""Tests for column expressions, using hand-picked and random inputs."""

import csv
import io
import json
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, transform

from tests.support import at, evaluate, collect_dicts
from trunkwatch.functions import alerts, clock, csv_text, money, phone, text
from trunkwatch.plans.detection.threats import score_feed_windows
from trunkwatch.sources.tables import ALERT_FEED

LONG_TEXT_LENGTH = 300_000


def assert_function_results(spark, function, expected, data_type="string"):
    results = evaluate(spark, function(col("value")), list(expected), data_type)
    assert dict(zip(expected, results, strict=True)) == expected


def random_texts(alphabet):
    rng = random.Random(2)
    return ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(3000)]


def test_foreign_numbers_and_prefixes(spark):
    assert_function_results(
        spark,
        phone.is_foreign,
        {
            "+8613": True,
            "+": True,
            "+1306": False,
            " +44": False,
            "44": False,
            None: None,
        },
    )
    assert_function_results(
        spark, phone.prefix, {"+861380": "+861", "+8": "+8", "": ""}
    )


def test_window_start_is_epoch_aligned_before_and_after_epoch(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    expected = {
        at(minutes=5): at(minutes=5),
        at(minutes=5, microseconds=-1): at(),
        before_epoch: datetime(1969, 12, 31, 23, 55, tzinfo=UTC),
    }
    assert_function_results(
        spark, lambda ts: clock.window_start(ts, 300), expected, "timestamp"
    )


def test_local_time_is_unaffected_by_session_time_zone_dst_gap(spark):
    expected = {
        datetime(2025, 3, 9, 8, 30, 0, 999_999, UTC): "2025-03-09 02:30:00.999",
        datetime(2025, 7, 1, 5, 59, 59, 0, UTC): "2025-06-30 23:59:59.000",
    }
    assert_function_results(spark, clock.local_time_text, expected, "timestamp")


def test_parse_utc_accepts_only_valid_dates_in_supported_formats(spark):
    invalid = [
        "2025-02-29",
        "2025-3-9",
        "2025-03-09 24:00:00",
        "2025-03-09T02:30:00",
        " 2025-03-09",
        "2025-03-09\n",
    ]
    valid = {"2025-03-05": at(), "2025-03-09 02:30:00": at(days=4, minutes=150)}
    assert_function_results(spark, clock.parse_utc, {**dict.fromkeys(invalid), **valid})


def test_parses_amounts_in_digits_and_words(spark):
    valid = {
        "$1,200.50": 120050,
        "45 Dollars": 4500,
        "$0": 0,
        "nineteen dollars": 1900,
        "Ninety nine dollars": 9900,
    }
    invalid = [
        "$5.5",
        " $5",
        "$5\n",
        "$1234567890",
        "twenty ten dollars",
        "twenty  one dollars",
        "$٥",
        "5",
    ]
    assert_function_results(spark, money.cents, {**valid, **dict.fromkeys(invalid)})


def test_preview_counts_code_points_and_has_content_ignores_unicode_whitespace(spark):
    assert_function_results(
        spark, text.preview, {"": "...", "😀" * 51: "😀" * 50 + "..."}
    )
    assert_function_results(
        spark,
        text.has_content,
        {None: False, " \t\u00a0\u2003": False, "\u200b": True, " x": True},
    )


def test_threat_level_uses_highest_severity_keyword(spark):
    levels = {
        "moderate, not SEVERE": "CRITICAL",
        "High risk": "HIGH",
        "high-risk": "LOW",
        "immoderately": "MEDIUM",
    }
    assert_function_results(spark, alerts.threat_level, levels)


def test_alert_message_has_fixed_keys_and_round_trips(spark):
    scored_df = score_feed_windows(
        spark.createDataFrame(
            [(1, "+861", at(), 150, 43, 1.005, 2.675)], ALERT_FEED.schema
        )
    )
    [row] = collect_dicts(
        scored_df.select(
            "message", alerts.parse_alert_message(col("message")).alias("alert")
        )
    )
    assert list(json.loads(row["message"]).items()) == [
        ("country_prefix", "+861"),
        ("calls", 150),
        ("prev_calls", 43),
        ("rolling_average", "1.01"),
        ("rolling_deviation", "2.68"),
        ("threshold", "8.02"),
        ("upper_bound", "9.03"),
        ("is_anomaly", True),
        ("timestamp", at().timestamp() * 1000),
        ("severity", "CRITICAL"),
    ]
    assert (
        row["alert"].items()
        >= {"window_end": at(), "calls": 150, "rolling_average": 1.01}.items()
    )


def test_split_line_splits_on_commas_followed_by_even_quote_count(spark):
    def reference_split(line):
        offsets = [
            match.start()
            for match in re.finditer(",", line)
            if line.count('"', match.start()) % 2 == 0
        ]
        return [
            line[start + 1 : end].replace('"', "")
            for start, end in zip([-1, *offsets], [*offsets, None], strict=True)
        ]

    assert_function_results(
        spark,
        csv_text.split_line,
        {line: reference_split(line) for line in random_texts('a é,,""')},
    )


def test_csv_parsing_matches_python_csv_reader(spark):
    def parse_csv(content):
        return [
            record for record in csv.reader(io.StringIO(content, newline="")) if record
        ]

    expected = {
        content: parse_csv(content)
        for content in random_texts(["a", " ", ",", ",", '"', '"', "\n", "\r\n"])
    }
    assert_function_results(
        spark,
        lambda content: transform(csv_text.records(content), csv_text.fields),
        expected,
    )


def test_long_fields_are_not_truncated(spark):
    line = '1,"' + 'x,""' * LONG_TEXT_LENGTH + '",2'
    assert_function_results(
        spark, csv_text.split_line, {line: ["1", "x," * LONG_TEXT_LENGTH, "2"]}
    )
    assert_function_results(
        spark, csv_text.fields, {line: ["1", 'x,"' * LONG_TEXT_LENGTH, "2"]}
    )


@pytest.mark.parametrize("encoding", ["cp437", "cp1252", "latin-1", "utf-8"])
def test_decode_matches_python_codecs(spark, encoding):
    expected = {
        content: content.decode(encoding, "replace")
        for content in (bytes(range(256)), "é░".encode())
    }
    assert_function_results(
        spark, lambda content: csv_text.decode(content, encoding), expected, "binary"
    )


def test_decode_rejects_unsupported_multibyte_encoding(spark):
    with pytest.raises(ValueError, match="single-byte"):
        csv_text.decode(col("value"), "utf-16")
