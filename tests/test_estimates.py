"""Tests that approximate aggregates and random sampling stay within their error bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from math import sqrt

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_call_rows,
    read_international_calls,
    read_json_lines,
    read_table,
    collect_dicts,
    write_table,
)
from trunkwatch.plans.calls import feed_health, traffic
from trunkwatch.plans.inference import health
from trunkwatch.plans.notes import rehearsal
from trunkwatch.sources.endpoints import Folder
from trunkwatch.sources.tables import CALL_EVENTS, CARE_NOTES, MODEL_REPLIES

PHRASES = {
    "amount": r" Amount: \$(?P<dollars>\d+\.\d\d)",
    "person": r" Handled by \w+ \w+",
    "location": r" Location: \w+",
    "org": r" Dept: [\w ]+",
}


def assert_percentiles(row, values):
    values = sorted(values)
    assert row["max_ms"] == values[-1]
    for percent in (50, 95, 99):
        estimate = row[f"p{percent}_ms"]
        tolerance = 0.002 * len(values) + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= percent / 100 * len(values)
            <= max_rank + tolerance
        )


def test_arrival_delay_percentiles(spark, data_dir):
    delays = defaultdict(list)
    for call in read_table(data_dir, CALL_EVENTS):
        delays[call["capture_zone"]].append(
            (call["arrived_at"] - call["record_ts"]) // timedelta(milliseconds=1)
        )
    for row in collect_dicts(feed_health.arrival_delay_percentiles(spark, data_dir)):
        values = delays.pop(row["capture_zone"])
        assert (row["records"], row["min_ms"]) == (len(values), min(values))
        assert row["over_30s"] == sum(value > 30_000 for value in values)
        assert_percentiles(row, values)
    assert not delays


def test_inference_latency_percentiles(spark, data_dir):
    latencies = defaultdict(list)
    for reply in read_table(data_dir, MODEL_REPLIES):
        if reply["status"] == 200:
            latencies[reply["model_version"], reply["sent_at"].date()].append(
                reply["elapsed_ms"]
            )
    for row in collect_dicts(health.inference_latency_percentiles(spark, data_dir)):
        values = latencies.pop((row["model_version"], row["sent_date"]))
        assert row["replies"] == len(values)
        assert_percentiles(row, values)
    assert not latencies


def test_approx_distinct_callers_is_exact_at_low_cardinality(spark, data_dir):
    callers = defaultdict(list)
    for call in read_international_calls(data_dir):
        for period in (str(call["record_ts"].date()), "all"):
            callers[call["from_address"][:4], period].append(call["from_address"])
    expected = [
        {
            "country_prefix": prefix,
            "period": period,
            "calls": len(addresses),
            "callers": len(set(addresses)),
        }
        for (prefix, period), addresses in callers.items()
    ]
    assert_same_rows(traffic.distinct_callers_approx(spark, data_dir), expected)


def test_daily_sketches_estimate_high_cardinality_over_date_range(spark, tmp_path):
    calls = (
        {"from_address": f"+999{number}", "record_ts": at(days=day)}
        for day in range(3)
        for number in range(day * 20_000, day * 20_000 + 50_000)
    )
    output = Folder(str(tmp_path / "sketches"))
    input_dir = write_table(tmp_path, CALL_EVENTS, make_call_rows(*calls))
    traffic.sketch_daily_callers(spark, CALL_EVENTS.folder(input_dir), output)
    traffic.estimate_callers(
        spark,
        output,
        Folder(str(tmp_path / "estimates"), "json"),
        first_day=date(2025, 3, 6),
    )
    [row] = read_json_lines(tmp_path / "estimates")
    assert row == {
        "country_prefix": "+999",
        "calls": 100_000,
        "callers": pytest.approx(70_000, rel=0.03),
    }


def test_augmentation_appends_phrases_in_order_at_expected_rates(spark, data_dir):
    texts = {
        note["note_id"]: note["note_text"] for note in read_table(data_dir, CARE_NOTES)
    }
    rows = collect_dicts(rehearsal.augment_archived_notes(spark, data_dir))
    assert len(rows) == sum(text is not None for text in texts.values())
    for row in rows:
        suffix_pattern = "".join(
            pattern for kind, pattern in PHRASES.items() if kind in row["added"]
        )
        match = re.fullmatch(
            re.escape(texts[row["note_id"]]) + suffix_pattern, row["augmented_text"]
        )
        assert 10 <= float(match.groupdict().get("dollars", 10)) <= 500
    for kinds, rate in {
        "amount": 0.3,
        "person": 0.2,
        "location": 0.15,
        "org": 0.1,
        "amount person": 0.06,
    }.items():
        observed = sum(set(kinds.split()) <= set(row["added"]) for row in rows)
        assert (
            abs(observed - len(rows) * rate)
            <= 4 * sqrt(len(rows) * rate * (1 - rate)) + 1
        )


def test_augmentation_depends_on_seed_but_not_partitioning(spark, sample_dir):
    notes_df = CARE_NOTES.read(spark, sample_dir)
    baseline, repartitioned, reseeded = (
        collect_dicts(
            rehearsal.augment_notes(df, "note_id", "note_text", seed).orderBy("note_id")
        )
        for df, seed in ((notes_df, 1), (notes_df.repartition(5), 1), (notes_df, 2))
    )
    assert baseline == repartitioned != reseeded
