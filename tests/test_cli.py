"""End-to-end CLI tests that chain jobs as an operator would. All messages are synthetic test data."""

import json
import tomllib
from pathlib import Path

import pytest

from tests.support import at, make_call_rows, read_json_lines, append_stream_file
from trunkwatch import cli
from trunkwatch.plans import all_jobs, all_queries
from trunkwatch.sources import addresses
from trunkwatch.sources.tables import SIP_RAW


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "create_session", lambda name: spark)

    def run_command(command):
        cli.main(command.split())
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


def make_raw_calls(calls_by_window):
    timestamps = (
        at(minutes=5 * window)
        for window, count in calls_by_window.items()
        for _ in range(count)
    )
    calls = (
        {"record_ts": ts, "payload": '{"from_address":"+8613"}'} for ts in timestamps
    )
    return make_call_rows(*calls, {"record_ts": at(hours=1), "payload": "keepalive"})


@pytest.mark.parametrize("job", all_jobs())
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "required" in capsys.readouterr().out


def test_list_shows_every_query(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_detector_warm_started_from_snapshot_alerts_in_first_window(run, tmp_path):
    append_stream_file(
        tmp_path / "old", SIP_RAW, make_raw_calls(dict.fromkeys(range(12), 2))
    )
    append_stream_file(tmp_path / "new", SIP_RAW, make_raw_calls({12: 14}))
    ingested = run(
        f"ingest-calls --source {tmp_path}/old --output {tmp_path}/calls --quarantine {tmp_path}/bad"
    )
    assert ingested == {"read": 25, "accepted": 24, "quarantined": 1}
    assert run(
        f"write-snapshot --source {tmp_path}/calls --output {tmp_path}/snapshot"
    ) == {"prefixes": 1}
    report = run(
        f"detect-call-spikes --source {tmp_path}/new --output {tmp_path}/alerts?format=text --unreadable console:BAD "
        f"--warm-start {tmp_path}/snapshot --checkpoint {tmp_path}/checkpoint --mode drain"
    )
    assert report == {
        "read": 15,
        "unreadable": 1,
        "international": 14,
        "windows": 1,
        "alerts": 1,
    }
    [alert] = read_json_lines(tmp_path / "alerts")
    assert alert.items() >= {
        ("country_prefix", "+861"),
        ("calls", 14),
        ("prev_calls", 2),
        ("rolling_average", "3.00"),
    }


def test_assessment_job_consumes_detector_alerts(run, monkeypatch, tmp_path):
    response = json.dumps({"choices": [{"message": {"content": "Looks severe."}}]})
    monkeypatch.setattr(
        addresses,
        "HttpPost",
        lambda url, headers: lambda request, timeout_seconds: (200, response),
    )
    append_stream_file(
        tmp_path / "raw",
        SIP_RAW,
        make_raw_calls({**dict.fromkeys(range(11), 2), 11: 40}),
    )
    run(
        f"detect-call-spikes --source {tmp_path}/raw --output {tmp_path}/alerts --unreadable {tmp_path}/bad "
        f"--checkpoint {tmp_path}/detect --mode drain"
    )
    run(
        f"assess-alert-stream --source {tmp_path}/alerts --analyst https://analyst.invalid/chat "
        f"--output {tmp_path}/assessed?format=json --checkpoint {tmp_path}/assess --mode catch-up"
    )
    [alert] = read_json_lines(tmp_path / "assessed")
    assert (alert["country_prefix"], alert["calls"], alert["threat_level"]) == (
        "+861",
        40,
        "CRITICAL",
    )


def test_detector_can_filter_to_inbound_volte_calls(run, tmp_path):
    cases = [
        ("Terminating", "volte-a"),
        ("Terminating", "VoLTE"),
        ("Originating", "volte-a"),
        (None, None),
    ]
    calls = (
        {"from_address": "+8613", "direction": direction, "service_provider": provider}
        for direction, provider in cases
    )
    append_stream_file(
        tmp_path / "raw",
        SIP_RAW,
        make_call_rows(*({"payload": json.dumps(call)} for call in calls)),
    )
    report = run(
        f"detect-call-spikes --source {tmp_path}/raw --output console: --unreadable console: "
        f"--direction Terminating --provider volte --checkpoint {tmp_path}/checkpoint --mode catch-up"
    )
    assert report == {"read": 4, "unreadable": 0, "international": 1}


def test_example_config_is_valid():
    config_path = Path(__file__).parents[1] / "examples" / "jobs.toml"
    for job in tomllib.loads(config_path.read_text()):
        assert (
            cli.parse([job, "--config", str(config_path)]).function
            is all_jobs()[job.replace("-", "_")]
        )


def test_cli_arguments_override_config_file(run, sample_dir, tmp_path):
    (tmp_path / "jobs.toml").write_text(f"""
        [relay-messages]
        source = "{sample_dir}/note_messages.parquet"
        model = "{sample_dir}/model_replies.parquet?key=record_id"
        output = "{tmp_path}/unused"
        checkpoint = "{tmp_path}/checkpoint"
        mode = "catch-up"
    """)
    report = run(
        f"relay-messages --config {tmp_path}/jobs.toml --output {tmp_path}/relayed?format=json"
    )
    assert (
        report["requests"]
        == len(read_json_lines(tmp_path / "relayed"))
        > report["failures"]
        > 0
    )
    assert not (tmp_path / "unused").exists()


def test_runs_query_by_name(run, sample_dir, tmp_path):
    run(
        f"query --name keyword_model_agreement --data-dir {sample_dir} --output {tmp_path}/rows?format=text"
    )
    assert [row["label"] for row in read_json_lines(tmp_path / "rows")] == [
        "SERVICE",
        "ISSUE",
        "AMOUNT",
    ]
    with pytest.raises(SystemExit, match="no query"):
        run(f"query --name nonesuch --data-dir {sample_dir} --output console:")
