"""Tests that the fraud ledger applies verdicts retroactively, whether calls or reviews arrive first."""

import pytest

from tests.support import (
    assert_same_rows,
    make_call_rows,
    crash,
    append_stream_file,
    read_table,
    run_sql,
    get_reference_sql,
)
from trunkwatch.operators import hot_keys
from trunkwatch.plans.fraud.ledger import (
    fraud_call_ledger_job,
    keep_fraud_ledger,
    read_ledger,
)
from trunkwatch.sources.endpoints import Folder
from trunkwatch.sources.tables import CALL_EVENTS, CALLER_REVIEWS
from trunkwatch.streaming.changes import ChangeLog
from trunkwatch.streaming.job import Mode, StreamJob


def catch_up(spark, root):
    sources = (
        Folder(str(root / name), max_per_batch=1) for name in ("calls", "reviews")
    )
    keep_fraud_ledger(
        StreamJob(spark, str(root / "checkpoint"), Mode.CATCH_UP),
        *sources,
        str(root / "ledger"),
    )
    return read_ledger(spark, str(root / "ledger"))


def append_input_batch(root, calls, reviews):
    """Append call records and (id, address, verdict) reviews to the input streams. All phone numbers are synthetic."""
    append_stream_file(root / "calls", CALL_EVENTS, calls)
    rows = [
        dict(zip(("review_id", "address", "verdict"), review, strict=True))
        for review in reviews
    ]
    append_stream_file(root / "reviews", CALLER_REVIEWS, rows)


def collect_ledger_entries(ledger_df):
    return sorted(
        (row.record_id, row.side, row.review_id) for row in ledger_df.collect()
    )


def test_ledger_is_correct_after_each_batch_and_replay(spark, tmp_path):
    address_pairs = [("+44", "+49"), (None, "+44"), ("+44", "+44"), ("+44 ", None)]
    calls = make_call_rows(
        *(
            {"from_address": caller, "to_address": callee}
            for caller, callee in address_pairs
        )
    )

    def run_batch_and_crash(new_calls, *reviews):
        append_stream_file(tmp_path / "calls", CALL_EVENTS, new_calls)
        rows = [
            {"review_id": review_id, "address": "+44", "verdict": verdict}
            for review_id, verdict in reviews
        ]
        append_stream_file(tmp_path / "reviews", CALLER_REVIEWS, rows)
        entries = sorted(
            (row.record_id, row.side, row.review_id)
            for row in catch_up(spark, tmp_path).collect()
        )
        crash(tmp_path / "checkpoint")
        return entries

    assert run_batch_and_crash(calls[:1]) == []
    assert run_batch_and_crash([], (5, "fraud"), (6, "unsure")) == [(1, "caller", 5)]
    assert run_batch_and_crash(calls[1:2], (4, "clean")) == [
        (1, "caller", 5),
        (2, "callee", 5),
    ]
    assert run_batch_and_crash(calls[2:], (8, "clean")) == []
    assert run_batch_and_crash([], (7, "fraud")) == []
    assert run_batch_and_crash([], (9, "fraud")) == [
        (1, "caller", 9),
        (2, "callee", 9),
        (3, "callee", 9),
        (3, "caller", 9),
    ]


def test_ledger_is_unaffected_by_batch_order_and_compaction(
    spark, awkward_dir, tmp_path, without_broadcasts
):
    for name, table, num_batches in (
        ("calls", CALL_EVENTS, 6),
        ("reviews", CALLER_REVIEWS, 10),
    ):
        for batch_index in range(num_batches):
            append_stream_file(
                tmp_path / name,
                table,
                read_table(awkward_dir, table)[batch_index::num_batches],
            )
    assert_same_rows(
        catch_up(spark, tmp_path),
        run_sql(get_reference_sql(fraud_call_ledger_job), awkward_dir),
    )


def test_foreign_verdict_skips_domestic_files_and_does_not_recompute_verdicts(
    spark, tmp_path, monkeypatch
):
    address_pairs = [("+44", "+1306"), ("+1306", "+1639")]
    append_input_batch(
        tmp_path,
        make_call_rows(
            *(
                {"from_address": caller, "to_address": callee}
                for caller, callee in address_pairs
            )
        ),
        [],
    )
    append_input_batch(tmp_path, [], [(1, "+44", "fraud")])
    scanned_files = set()
    materialized_plans = []
    original_merge = ChangeLog.merge
    original_materialize = hot_keys.materialize

    def merge_spy(log, df, *args, **kwargs):
        scanned_files.update(path for path in df.inputFiles() if "_sides/" in path)
        original_merge(log, df, *args, **kwargs)

    def materialize_spy(df):
        materialized_plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(ChangeLog, "merge", merge_spy)
    monkeypatch.setattr(hot_keys, "materialize", materialize_spy)
    assert collect_ledger_entries(catch_up(spark, tmp_path)) == [(1, "caller", 1)]
    assert [row.address for row in spark.read.parquet(*scanned_files).collect()] == [
        "+44"
    ]
    assert ["InMemoryRelation" in plan for plan in materialized_plans] == [False, False]


def test_domestic_verdict_in_large_batch_is_applied_despite_malformed_rows_and_failure(
    spark, tmp_path, monkeypatch
):
    address_pairs = [("+44", "+1306"), ("+1306", None), (None, None), ("", "+1306 ")]
    calls = make_call_rows(
        *(
            {"from_address": caller, "to_address": callee}
            for caller, callee in address_pairs
        )
    )
    unrelated_reviews = [
        (review_id, f"+49{review_id}", "fraud") for review_id in range(10, 3000)
    ]
    malformed_reviews = [
        (1, "", "fraud"),
        (2, None, "fraud"),
        (3, "+44", None),
        (None, "+44", "fraud"),
    ]
    append_input_batch(tmp_path, calls * 2, malformed_reviews)
    append_input_batch(
        tmp_path,
        calls[:1],
        [*unrelated_reviews, *malformed_reviews, *[(4, "+1306", "fraud")] * 2],
    )
    original_merge = ChangeLog.merge

    def fail_after_merging(log, df, batch_id, **kwargs):
        original_merge(log, df, batch_id, **kwargs)
        if batch_id == 1:
            raise OSError("disk gone")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk gone"):
        patch.setattr(ChangeLog, "merge", fail_after_merging)
        catch_up(spark, tmp_path)
    assert collect_ledger_entries(catch_up(spark, tmp_path)) == [
        (1, "callee", 4),
        (2, "caller", 4),
        (4, "caller", 1),
    ]
    append_input_batch(tmp_path, [], [(5, "+1306", "clean")])
    assert collect_ledger_entries(catch_up(spark, tmp_path)) == [(4, "caller", 1)]
