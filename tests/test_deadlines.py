"""Check start times, finish times and positions of requests with deadlines against a sequential per-partition simulation."""

import json
import random
import time
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, floor, lit

from tests.support import (
    assert_same_rows,
    at,
    crash,
    append_stream_file,
    read_table,
    collect_dicts,
    run_sql,
    write_table,
)
from trunkwatch.operators.admission import with_busy_period
from trunkwatch.operators.models import MESSAGE_LIMITS, LiveModel, RecordedModel
from trunkwatch.plans.inference.deadlines import (
    RESULT_SCHEMA,
    note_request_deadline_job,
    request_under_deadline,
)
from trunkwatch.plans.sql_parts import NOTES, first_reply_per_key
from trunkwatch.sources.endpoints import Folder
from trunkwatch.sources.tables import MODEL_REPLIES, NOTE_MESSAGES
from trunkwatch.streaming.job import Mode, Replay, StreamJob


def simulate_requests_sequentially(data_dir, room=200):
    requests_sql = f"""
        SELECT record_id, topic_partition, arrived_at, elapsed_ms, status, body
        FROM {NOTES} LEFT JOIN {first_reply_per_key("model_replies", "record_id")} USING (record_id) ORDER BY record_id"""
    requests_by_partition = defaultdict(list)
    for row in run_sql(requests_sql, data_dir):
        history = requests_by_partition[row["topic_partition"]]
        start = max(
            [row["arrived_at"], *(request["started_at"] for request in history[-1:])]
        )
        while (
            len(
                end_times := [
                    request["finished_at"]
                    for request in history
                    if request["finished_at"] > start
                ]
            )
            >= room
        ):
            start = min(end_times)
        timed_out = row["elapsed_ms"] is None or row["elapsed_ms"] > 8000
        end = start + timedelta(
            milliseconds=8000 if timed_out else max(row["elapsed_ms"], 0)
        )
        response = {
            name: None if timed_out else row[name] for name in ("status", "body")
        }
        key = {name: row[name] for name in ("record_id", "topic_partition")}
        times = {"started_at": start, "finished_at": end}
        history.append(
            {**key, **times, "position": 0, "timed_out": timed_out, **response}
        )
    return [
        {**request, "position": position}
        for requests in requests_by_partition.values()
        for position, request in enumerate(
            sorted(requests, key=lambda request: request["finished_at"]), 1
        )
    ]


def note(record_id, partition, seconds):
    payload = json.dumps({"can": str(record_id), "note_type": None, "text": ""})
    return {
        "record_id": record_id,
        "topic_partition": partition,
        "arrived_at": at(seconds=seconds),
        "payload": payload,
    }


@pytest.fixture(scope="module")
def flood_dir(tmp_path_factory):
    """Write traffic with bursts above the in-flight limit, steady load, idle gaps, ties and out-of-order arrivals."""
    rng = random.Random(3)
    data_dir = tmp_path_factory.mktemp("flood")
    seconds = 0
    notes = []
    for i in range(2400):
        seconds += 3000 if i % 800 == 0 else rng.choice([0, 1, 8, 60]) * (i % 800 > 600)
        notes.append(
            note(3 * i, rng.choice([0, 0, 0, 1]), seconds - rng.choice([0] * 9 + [100]))
        )
    durations = [-5, 0, 1, 1000, 4000, 7999, 8000, 8001]
    replies = [
        {
            "reply_id": i,
            "record_id": 3 * rng.randrange(2400),
            "elapsed_ms": rng.choice(durations),
            "status": status,
        }
        for i, status in enumerate([200, 500, None] * 1500)
    ]
    write_table(data_dir, NOTE_MESSAGES, rng.sample(notes, len(notes)))
    return write_table(data_dir, MODEL_REPLIES, replies)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "flood_dir"])
def test_replay_matches_sequential_simulation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        note_request_deadline_job(spark, data_dir),
        simulate_requests_sequentially(data_dir),
    )


def test_results_are_unaffected_by_micro_batching_partition_lag_and_crashes(
    spark, flood_dir, tmp_path
):
    notes = sorted(
        read_table(flood_dir, NOTE_MESSAGES),
        key=lambda row: (row["topic_partition"], row["record_id"]),
    )
    source = Folder(str(tmp_path / "notes"), max_per_batch=1)
    output = Folder(str(tmp_path / "results"))
    model = RecordedModel(MODEL_REPLIES.read(spark, flood_dir), "record_id")
    for mode, batches in (
        (Mode.CATCH_UP, [notes[:300], notes[300:302]]),
        (Mode.DRAIN, [notes[302:1900], notes[1900:]]),
    ):
        for batch in batches:
            append_stream_file(source.path, NOTE_MESSAGES, batch)
        job = StreamJob(spark, str(tmp_path / "checkpoint"), mode, partitions=2)
        assert (
            request_under_deadline(job, source, model, output, max_in_flight=7)[
                "results"
            ]
            > 250
        )
        crash(job.checkpoint)
    assert_same_rows(
        output.read(spark, RESULT_SCHEMA),
        simulate_requests_sequentially(flood_dir, room=7),
    )


def test_advancing_clock_emits_pending_requests_of_idle_partition(
    spark, empty_dir, tmp_path
):
    source = Folder(str(tmp_path / "notes"))
    output = Folder(str(tmp_path / "results"))
    append_stream_file(source.path, NOTE_MESSAGES, [note(1, 0, 0), note(2, 0, 1)])
    unresponsive_model = RecordedModel(
        MODEL_REPLIES.read(spark, empty_dir), "record_id"
    )
    for seconds, expected in ((8, [1]), (9, [1, 2]), (10, [1, 2])):
        job = StreamJob(
            spark,
            str(tmp_path / "checkpoint"),
            Mode.CATCH_UP,
            clock_until=at(seconds=seconds),
        )
        request_under_deadline(job, source, unresponsive_model, output)
        assert [
            row.position
            for row in output.read(spark, RESULT_SCHEMA).orderBy("record_id").collect()
        ] == expected


def test_partition_splits_into_busy_periods_at_idle_gaps(spark):
    ready_us = (floor(col("id") / 100) * 60_000_000).alias("ready_us")
    requests = spark.range(5000).select(
        lit(0).alias("topic_partition"), col("id").alias("record_id"), ready_us
    )
    period_sizes = with_busy_period(requests, MESSAGE_LIMITS).groupBy("stretch").count()
    assert [row["count"] for row in period_sizes.collect()] == [100] * 50


def test_hung_live_request_times_out_at_deadline_and_finishes_last(spark, tmp_path):
    # Stub service that hangs on the first note.
    def send(request, timeout_seconds):
        time.sleep(600 if json.loads(request)["can"] == "0" else 0)
        return 200, "answer"

    source = NOTE_MESSAGES.folder(
        write_table(tmp_path, NOTE_MESSAGES, [note(i, 0, 0) for i in range(5)])
    )
    output = Folder(str(tmp_path / "results"))
    report = request_under_deadline(
        Replay(spark),
        source,
        LiveModel(send),
        output,
        deadline_ms=1500,
        max_in_flight=2,
    )
    assert report == {"read": 5, "unreadable": 0, "results": 5, "timeouts": 1}
    [hung_request] = collect_dicts(
        output.read(spark, RESULT_SCHEMA).filter("timed_out")
    )
    assert list(hung_request.values()) == [
        0,
        0,
        at(),
        at(milliseconds=1500),
        5,
        True,
        None,
        None,
    ]
