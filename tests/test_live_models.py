"""Tests for live model inference, with stub functions in place of the remote services."""

import http.client
import json
import time
from unittest.mock import Mock

from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    read_json_lines,
    collect_dicts,
    run_sql,
    get_reference_sql,
)
from trunkwatch.operators.models import HttpPost, LiveModel, RequestLimits
from trunkwatch.plans.detection import backfill, threats
from trunkwatch.plans.inference.enrichment import enrich_notes
from trunkwatch.plans.notes import messages
from trunkwatch.session import default_settings
from trunkwatch.sources.endpoints import Folder
from trunkwatch.sources.tables import CALL_EVENTS, NOTE_MESSAGES
from trunkwatch.streaming.job import Replay


def ask(spark, send, num_requests, max_in_flight):
    requests_df = spark.range(0, num_requests, 1, 1)
    replies_df = LiveModel(send).ask(
        requests_df, "id", col("id").cast("string"), RequestLimits(2_000, max_in_flight)
    )
    return [row["reply"] for row in collect_dicts(replies_df.orderBy("id"))]


def test_failed_request_does_not_affect_other_requests(spark):
    def send(request, timeout_seconds):
        if request == "1":
            raise TimeoutError(f"nothing in {timeout_seconds} s")
        return 200, f"answer {request}"

    replies = [
        (reply["status"], reply["body"], reply["error_text"])
        for reply in ask(spark, send, 3, 2)
    ]
    assert replies == [
        (200, "answer 0", None),
        (None, None, "nothing in 2.0 s"),
        (200, "answer 2", None),
    ]


def test_task_concurrency_peaks_at_max_in_flight(spark):
    active_requests = set()

    def send(request, timeout_seconds):
        active_requests.add(request)
        time.sleep(0.05)
        in_flight = len(active_requests)
        active_requests.remove(request)
        return 200, str(in_flight)

    replies = ask(spark, send, 60, 5)
    assert max(int(reply["body"]) for reply in replies) == 5
    assert min(reply["elapsed_ms"] for reply in replies) >= 50


def test_hung_request_times_out_without_blocking_others(spark):
    def send(request, timeout_seconds):
        time.sleep(600 if request == "0" else 0)
        return 200, "answer"

    start_time = time.monotonic()
    timed_out, *others = ask(spark, send, 4, 1)
    assert time.monotonic() - start_time < 60
    assert (timed_out["status"], timed_out["elapsed_ms"], timed_out["error_text"]) == (
        None,
        2_001,
        "no answer within 2000 ms",
    )
    assert [reply["status"] for reply in others] == [200] * 3


def test_slow_request_does_not_delay_next_arrow_batch(spark):
    def send(request, timeout_seconds):
        time.sleep(1.5 if request == "0" else 0)
        return 200, str(time.monotonic())

    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        slow_end_time, *other_end_times = (
            float(reply["body"]) for reply in ask(spark, send, 9, 2)
        )
    assert len(other_end_times) == 8 and max(other_end_times) < slow_end_time


def test_http_post_reuses_connection_until_reset_and_returns_error_responses(
    monkeypatch,
):
    connection_cls = Mock()
    connection = connection_cls.return_value
    connection.getresponse.return_value = Mock(status=503, read=lambda: b"try later")
    connection.request.side_effect = [None, None, ConnectionResetError, None]
    monkeypatch.setattr(http.client, "HTTPConnection", connection_cls)
    post = HttpPost("http://model.invalid:8000/predict?v=1", {"api-key": "made-up"})
    assert [(post('"é"', 8), connection_cls.call_count) for _ in range(3)] == [
        ((503, "try later"), n) for n in (1, 1, 2)
    ]
    connection_cls.assert_called_with("model.invalid:8000", timeout=8)
    headers = {"Content-Type": "application/json", "api-key": "made-up"}
    connection.request.assert_called_with(
        "POST", "/predict?v=1", '"é"'.encode(), headers
    )


def test_every_alert_is_sent_to_model_for_assessment(spark, sample_dir, tmp_path):
    def echo(request, timeout_seconds):
        prompt = json.loads(request)["messages"][1]["content"]
        return 200, json.dumps(
            {"choices": [{"message": {"content": f"Suspicious. {prompt}"}}]}
        )

    output = Folder(str(tmp_path / "assessed"))
    report = threats.assess_stored_calls(
        spark, CALL_EVENTS.folder(sample_dir), LiveModel(echo), output
    )
    alerts = [
        row
        for row in run_sql(
            get_reference_sql(backfill.anomaly_history_backfill), sample_dir
        )
        if row["is_anomaly"]
    ]
    assert report == {"alerts": len(alerts), "unanswered": 0}
    assessed_df = spark.read.parquet(output.path)
    assert_same_rows(assessed_df.select(*alerts[0]), alerts)
    for alert in collect_dicts(assessed_df):
        assert alert["threat_level"] == "HIGH"
        assert (
            f"Country Prefix: {alert['country_prefix']}\nCurrent Calls: {alert['calls']}\n"
            in alert["analysis"]
        )


def test_enrichment_sends_one_request_per_note_and_samples_every_tenth(
    spark, sample_dir, tmp_path
):
    request_log = tmp_path / "requests"

    def send(request, timeout_seconds):
        with request_log.open("a") as log_file:
            log_file.write(".")
        return 200, json.dumps({"PERSON": [json.loads(request)["can"]]})

    sinks = [
        Folder(str(tmp_path / name), "text")
        for name in ("results", "unreadable", "sample")
    ]
    report = enrich_notes(
        Replay(spark), NOTE_MESSAGES.folder(sample_dir), LiveModel(send), *sinks
    )
    results, malformed, sample = (read_json_lines(sink.path) for sink in sinks)
    assert (
        len(results)
        == len(request_log.read_text())
        == report["requests"]
        == report["answered"]
    )
    assert len(malformed) == report["unreadable"] == report["read"] - len(results) > 0
    assert len(sample) == len(
        run_sql(get_reference_sql(messages.note_every_tenth_sample), sample_dir)
    )
    assert all(
        entry["PERSON"] == [entry["can"]] and entry["e2e_latency_ms"] > 0
        for entry in sample
    )
