"""Tests for spike detection rules on short count series, and for the batch detector's history and snapshot tables."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from statistics import fmean, pstdev, pvariance

import pytest

from tests.support import (
    assert_same_rows,
    at,
    read_international_calls,
    append_stream_file,
    read_table,
    collect_dicts,
    run_sql,
    get_reference_sql,
)
from trunkwatch.operators import spikes
from trunkwatch.plans.detection import backfill
from trunkwatch.plans.detection.variants import spike_free_baseline_alerts
from trunkwatch.sources.endpoints import Folder
from trunkwatch.sources.tables import CALL_EVENTS

WINDOW = timedelta(minutes=5)


def score(spark, series, scorer=spikes.score_rolling, **rule):
    counts = [
        ("+861", at() + index * WINDOW, calls) for index, calls in enumerate(series)
    ]
    counts_df = spark.createDataFrame(
        counts, "country_prefix string, window_start timestamp, calls bigint"
    )
    return collect_dicts(
        scorer(counts_df, rule=spikes.SpikeRule(**rule)).orderBy("window_start")
    )


def test_spike_after_stable_baseline_is_flagged(spark):
    first, *_, last = score(spark, [45, 42, 48, 50, 43, 46, 44, 47, 49, 45, 43, 150])
    assert (first["prev_calls"], first["rolling_deviation"], first["is_anomaly"]) == (
        0,
        0,
        False,
    )
    assert (last["prev_calls"], last["is_anomaly"], last["severity"]) == (
        43,
        True,
        "WARNING",
    )
    statistics = [
        last[name] for name in ("rolling_average", "rolling_deviation", "upper_bound")
    ]
    assert statistics == pytest.approx([54.333, 28.944, 141.164], abs=1e-3)


@pytest.mark.parametrize("calm", [1, 7, 3_000_000_000])
def test_count_equal_to_upper_bound_is_not_flagged(spark, calm):
    at_bound = score(spark, [calm] * 9 + [calm * 3 + 31])[-1]
    assert at_bound["upper_bound"] == pytest.approx(at_bound["calls"])
    assert not at_bound["is_anomaly"]
    assert score(spark, [calm] * 10 + [calm * 3 + 31])[-1]["is_anomaly"]


def test_anomaly_requires_more_than_ten_calls(spark):
    assert [
        score(spark, [1] * 11 + [calls])[-1]["is_anomaly"] for calls in (10, 11)
    ] == [False, True]


def test_rolling_average_covers_last_twelve_windows(spark):
    assert [row["rolling_average"] for row in score(spark, [125] + [5] * 12)[-2:]] == [
        15,
        5,
    ]


def test_trailing_baseline_applies_custom_rule_and_can_reach_critical_severity(spark):
    scored = score(
        spark,
        [4, 6, 15, 5, 5, 11],
        spikes.score_trailing,
        history=2,
        sigmas=2.5,
        min_count=0,
    )
    alerts = [(row["calls"], row["severity"]) for row in scored if row["is_anomaly"]]
    assert alerts == [(15, "WARNING"), (11, "CRITICAL")]


def test_spike_rule_rejects_zero_history():
    with pytest.raises(ValueError, match="positive"):
        spikes.SpikeRule(history=0)


def test_spike_free_baseline_matches_python_reference(spark, data_dir):
    counts = defaultdict(Counter)
    for call in read_international_calls(data_dir):
        counts[call["from_address"][:4]][(call["record_ts"] - at()) // WINDOW] += 1
    expected = []
    for prefix, windows in counts.items():
        normal_counts, streak = [], 0
        for window_index, calls in sorted(windows.items()):
            baseline = normal_counts[-12:]
            excess = calls - Fraction(sum(baseline), 12)
            if (
                len(baseline) < 12
                or calls <= 10
                or excess <= 0
                or excess**2 <= 9 * pvariance(map(Fraction, baseline))
            ):
                normal_counts, streak = [*baseline, calls], 0
                continue
            streak += 1
            window = {
                "country_prefix": prefix,
                "window_end": at() + (window_index + 1) * WINDOW,
                "calls": calls,
            }
            upper_bound = fmean(baseline) + 3 * pstdev(baseline)
            expected.append(
                {
                    **window,
                    "rolling_average": fmean(baseline),
                    "upper_bound": upper_bound,
                    "streak": streak,
                }
            )
    assert any(alert["streak"] > 1 for alert in expected)
    assert_same_rows(spike_free_baseline_alerts(spark, data_dir), expected)


def test_backfill_overwrites_only_requested_dates(spark, awkward_dir, tmp_path):
    table_path = str(tmp_path / "history")
    day = date(2025, 3, 6)
    backfill.backfill_history(spark, CALL_EVENTS.folder(awkward_dir), table_path)
    full_history = collect_dicts(backfill.history_table(spark, table_path).read())

    report = backfill.backfill_history(
        spark, CALL_EVENTS.folder(awkward_dir), table_path, day, day
    )
    other_day_rows = [row for row in full_history if row["window_start"].date() != day]
    assert 0 < report["windows"] == len(full_history) - len(other_day_rows)
    assert_same_rows(backfill.history_table(spark, table_path).read(), full_history)

    append_stream_file(tmp_path / "no_calls", CALL_EVENTS, [])
    backfill.backfill_history(
        spark, Folder(str(tmp_path / "no_calls")), table_path, day, day
    )
    assert_same_rows(backfill.history_table(spark, table_path).read(), other_day_rows)


def test_backfill_reuses_earlier_windows_only_if_history_table_is_complete(
    spark, sample_dir, tmp_path
):
    table_path = str(tmp_path / "history")
    day = date(2025, 3, 7)
    all_calls = CALL_EVENTS.folder(sample_dir)
    windows = run_sql(get_reference_sql(backfill.anomaly_history_backfill), sample_dir)
    expected = [row for row in windows if row["window_start"].date() == day]
    for backfill_day in (date(2025, 3, 6), day):
        backfill.backfill_history(
            spark, all_calls, table_path, backfill_day, backfill_day
        )
    assert_same_rows(backfill.history_table(spark, table_path).read([day]), expected)

    backfill.backfill_history(spark, all_calls, table_path)
    day_calls = [
        call
        for call in read_table(sample_dir, CALL_EVENTS)
        if call["record_ts"].date() == day
    ]
    append_stream_file(tmp_path / "one_day", CALL_EVENTS, day_calls)
    backfill.backfill_history(
        spark, Folder(str(tmp_path / "one_day")), table_path, day, day
    )
    assert_same_rows(backfill.history_table(spark, table_path).read(), windows)


def test_incremental_snapshot_matches_full_rebuild(spark, awkward_dir, tmp_path):
    calls = read_table(awkward_dir, CALL_EVENTS)
    cutoff = at(days=5, hours=2)
    append_stream_file(
        tmp_path / "earlier",
        CALL_EVENTS,
        [call for call in calls if call["arrived_at"] < cutoff],
    )
    append_stream_file(
        tmp_path / "later",
        CALL_EVENTS,
        [call for call in calls if call["arrived_at"] >= cutoff],
    )
    earlier, later, first, second = (
        Folder(str(tmp_path / name)) for name in ("earlier", "later", "first", "second")
    )
    backfill.write_snapshot(spark, earlier, first)
    backfill.write_snapshot(spark, later, second, previous=first)
    expected = collect_dicts(backfill.detector_state_snapshot(spark, awkward_dir))
    assert_same_rows(second.read(spark, spikes.SNAPSHOT_SCHEMA), expected)
