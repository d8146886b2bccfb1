"""Jobs that wait for time to pass go by their slowest partition, or by the clock, and lose no row."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    at,
    make_call_rows,
    crash,
    append_stream_file,
    read_table,
    collect_dicts,
    run_sql,
    get_reference_sql,
)
from trunkwatch.plans.calls import counts, ingest
from trunkwatch.plans.detection import live
from trunkwatch.plans.fraud import watch
from trunkwatch.plans.inference import results
from trunkwatch.sources.endpoints import ConsoleSink, Folder
from trunkwatch.sources.tables import CALL_EVENTS, MODEL_REPLIES, NOTE_MESSAGES, SIP_RAW
from trunkwatch.streaming.backlog import PendingRowBuffer
from trunkwatch.streaming.job import Mode, StreamJob
from trunkwatch.streaming.progress import Step

JOBS = {
    counts.count_prefixes: (counts.call_prefix_counter_job, SIP_RAW),
    counts.count_sliding_windows: (counts.sliding_prefix_counts_stream, CALL_EVENTS),
    live.detect_call_spikes: (live.call_anomaly_job, SIP_RAW),
    live.detect_spikes_by_record_time: (live.call_anomaly_event_time_job, CALL_EVENTS),
    ingest.drop_repeated_calls: (ingest.call_dedup_stream, CALL_EVENTS),
    watch.follow_caller_bursts: (watch.caller_burst_sessions_stream, CALL_EVENTS),
    watch.match_callbacks: (watch.callback_matches_stream, CALL_EVENTS),
    watch.flag_compromised_lines: (watch.compromised_line_alerts_stream, CALL_EVENTS),
    results.report_reply_timeouts: (
        results.note_reply_timeouts_stream,
        NOTE_MESSAGES,
        MODEL_REPLIES,
    ),
}


def read_partition_logs(folder, table):
    rows = sorted(read_table(folder, table), key=lambda row: next(iter(row.values())))
    partitions = sorted({row.get("topic_partition", 0) for row in rows})
    return [
        [row for row in rows if row.get("topic_partition", 0) == partition]
        for partition in partitions
    ]


def partition_by_partition(logs, piece):
    return [row for log in logs[piece::4] for row in log]


def a_quarter_of_each(logs, piece):
    return [
        row
        for log in logs
        for row in log[len(log) * piece // 4 : len(log) * (piece + 1) // 4]
    ]


@pytest.fixture(scope="module")
def runs(spark, sample_dir, tmp_path_factory, request):
    """The selected tests' runs, a few at a time. Each takes two files, stops, and then drains two more."""

    def run(root, job, feed, knows_partitions):
        logs = {
            table: read_partition_logs(sample_dir, table) for table in JOBS[job][1:]
        }
        partitions = len(logs[JOBS[job][1]]) if knows_partitions else None
        sources = [Folder(str(root / table.name), max_per_batch=1) for table in logs]
        outputs = [
            Folder(str(root / name))
            for name in ("output", "second")[: 1 + (job.__module__ == live.__name__)]
        ]
        for mode, pieces in ((Mode.CATCH_UP, (0, 1)), (Mode.DRAIN, (2, 3))):
            for table in logs:
                for piece in pieces:
                    append_stream_file(
                        root / table.name, table, feed(logs[table], piece)
                    )
            job(
                StreamJob(spark, str(root / "checkpoint"), mode, partitions=partitions),
                *sources,
                *outputs,
            )
        return root

    selected = [
        item
        for item in request.session.items
        if item.module is request.module and "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(
            run, tmp_path_factory.mktemp("feed"), **item.callspec.params
        )
        for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize(
    ("feed", "knows_partitions"),
    [
        (partition_by_partition, False),
        (partition_by_partition, True),
        (a_quarter_of_each, True),
    ],
)
def test_lagging_partitions_change_nothing(
    spark, sample_dir, runs, request, job, feed, knows_partitions
):
    root = runs[request.node.name].result()
    expected = run_sql(get_reference_sql(JOBS[job][0]), sample_dir)
    written = spark.read.parquet(str(root / "output"))
    assert_same_rows(written.select(*expected[0]), expected)
    assert not (root / "checkpoint" / "late").exists()
    if feed is a_quarter_of_each:
        assert (
            written.filter("batch < 4").count() > 0
        ), "results must not all wait for the drain"


def test_calls_for_a_finished_window_go_to_the_late_output(spark, tmp_path):
    source = Folder(str(tmp_path / "calls"), max_per_batch=1)
    output = Folder(str(tmp_path / "counts"))
    for call in make_call_rows(
        *(
            {"from_address": "+44", "record_ts": at(minutes=minute)}
            for minute in (0, 60, 1)
        )
    ):
        append_stream_file(source.path, CALL_EVENTS, [call])
    job = StreamJob(
        spark,
        str(tmp_path / "checkpoint"),
        Mode.CATCH_UP,
        partitions=1,
        late=str(tmp_path / "late"),
    )
    assert counts.count_sliding_windows(job, source, output, 300, 300) == {
        "windows": 1,
        "late_window_counts": 1,
    }
    [late] = collect_dicts(spark.read.parquet(f"{job.late}/window_counts"))
    assert (late["country_prefix"], late["window_start"], late["calls"]) == (
        "+44",
        at(),
        1,
    )


@dataclass
class StopAtFirstRowSink:
    rows: list = field(default_factory=list)

    def write_batch(self, rows, batch_id, value=None):
        self.rows += rows.collect()
        if self.rows:
            raise RuntimeError("seen enough")
        return True


@pytest.mark.parametrize("max_per_batch", [None, 1])
def test_the_clock_raises_an_alert_without_a_later_record_and_despite_an_idle_partition(
    spark, tmp_path, max_per_batch
):
    last_window = time.time() // 300 - 2
    for windows in ([*range(-11, 0)] * 2, [0] * 10, [0] * 10, [0] * 10, [0] * 10):
        times = (
            datetime.fromtimestamp((last_window + window) * 300, UTC)
            for window in windows
        )
        calls = make_call_rows(
            *(
                {"payload": '{"from_address":"+44"}', "record_ts": moment}
                for moment in times
            )
        )
        append_stream_file(tmp_path / "raw", SIP_RAW, calls)
    source = Folder(str(tmp_path / "raw"), max_per_batch=max_per_batch)
    alerts = StopAtFirstRowSink()
    job = StreamJob(
        spark, str(tmp_path / "checkpoint"), Mode.LIVE, interval_seconds=1, partitions=2
    )
    with ThreadPoolExecutor(1) as pool, pytest.raises(
        StreamingQueryException, match="seen enough"
    ):
        try:
            pool.submit(
                live.detect_call_spikes, job, source, alerts, ConsoleSink()
            ).result(timeout=180)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert [(alert.country_prefix, alert.calls) for alert in alerts.rows] == [
        ("+44", 40)
    ]


def test_a_stopped_clock_closes_just_the_windows_that_it_reaches_and_a_later_one_goes_on(
    spark, tmp_path
):
    source = Folder(str(tmp_path / "raw"), max_per_batch=1)
    scores = Folder(str(tmp_path / "scores"))
    alerts = Folder(str(tmp_path / "alerts"))

    def run(until, *partitions):
        for partition, minutes in enumerate(partitions):
            call = {"payload": '{"from_address":"+44"}', "topic_partition": partition}
            append_stream_file(
                source.path,
                SIP_RAW,
                make_call_rows(
                    *({**call, "record_ts": at(minutes=minute)} for minute in minutes)
                ),
            )
        job = StreamJob(
            spark,
            str(tmp_path / "checkpoint"),
            Mode.CATCH_UP,
            partitions=3,
            clock_until=until,
        )
        live.score_calls_by_clock(job, source, scores, alerts)
        crash(job.checkpoint)
        return sorted(
            map(
                tuple,
                scores.read(
                    spark, "local_end string, calls bigint, is_anomaly boolean"
                ).collect(),
            )
        )

    quiet = run(at(minutes=60, microseconds=-1), [55] * 30, range(0, 55, 5))
    assert quiet == [
        (f"2025-03-04 18:{minute:02}:00 CST", 1, False) for minute in range(5, 60, 5)
    ]
    assert run(at(minutes=60), [59, 60]) == [
        *quiet,
        ("2025-03-04 19:00:00 CST", 31, True),
    ]
    assert run(at(minutes=65))[12:] == [("2025-03-04 19:05:00 CST", 1, False)]
    assert [alert.calls for alert in alerts.read(spark, "calls bigint").collect()] == [
        31
    ]


def test_waiting_rows_are_written_once_released_once_and_then_forgotten(
    spark, tmp_path
):
    backlog = PendingRowBuffer(StreamJob(spark, str(tmp_path)), "rows", due=col("id"))

    def released(batch_id, due, before, now):
        rows = backlog.release(
            spark.range(due, due + 1), Step(batch_id, before, now, {})
        )
        pieces = len(list((tmp_path / "backlog" / "rows").iterdir()))
        return (
            None if rows is None else sorted(row.id for row in rows.collect())
        ), pieces

    steps = [
        (0, 10, 0, 5),
        (1, 20, 5, 5),
        (2, 7, 5, 10),
        (2, 7, 5, 10),
        (3, 30, 10, 20),
        (4, 40, 20, 21),
    ]
    expected = [(None, 1), (None, 2), ([7, 10], 2), ([7, 10], 2), ([20], 2), (None, 2)]
    assert [released(*step) for step in steps] == expected
