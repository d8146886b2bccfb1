"""Tests for folders, Kafka topics, versioned tables and streaming jobs. Messages, hosts and tokens are synthetic."""

import os
import time
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tests.support import at, make_call_rows, append_stream_file, collect_dicts
from trunkwatch.operators.materialize import materialize
from trunkwatch.plans.calls.counts import count_sliding_windows
from trunkwatch.plans.calls.ingest import ingest_calls
from trunkwatch.plans.calls.raw_messages import copy_messages, summarise_calls
from trunkwatch.plans.detection.threats import score_feed_windows
from trunkwatch.sources import addresses, files
from trunkwatch.sources.endpoints import ConsoleSink, Folder
from trunkwatch.sources.exports import ExportFolder
from trunkwatch.sources.kafka import KafkaTopic
from trunkwatch.sources.tables import (
    ALERT_FEED,
    CALL_EVENTS,
    CARE_NOTES,
    NOTE_MESSAGES,
    SIP_RAW,
)
from trunkwatch.sources.versioned import VersionedTable
from trunkwatch.streaming.changes import ChangeLog
from trunkwatch.streaming.job import Mode, StreamJob

TOPIC = KafkaTopic("broker.invalid:9092", "calls")


def to_consumer_records(records_df):
    """Convert producer records to the format the Kafka connector returns on read."""
    return records_df.select(
        col("key").cast("binary"),
        col("value").cast("binary"),
        lit(3).alias("partition"),
        monotonically_increasing_id().alias("offset"),
        lit(at()).alias("timestamp"),
    )


def round_trip_through_topic(df, schema, value_col=None, key_col=None):
    return collect_dicts(
        TOPIC.to_rows(
            to_consumer_records(TOPIC.to_records(df.coalesce(1), value_col, key_col)),
            schema,
        )
    )


def test_topic_round_trip_preserves_key_payload_and_order(spark):
    df = spark.createDataFrame(
        [("007", "é{"), (None, None)], "can string, message string"
    )
    first, second = round_trip_through_topic(df, NOTE_MESSAGES.schema, "message", "can")
    assert [(row["record_key"], row["payload"]) for row in (first, second)] == [
        ("007", "é{"),
        (None, None),
    ]
    assert first["record_id"] < second["record_id"] and (
        first["topic_partition"],
        first["arrived_at"],
    ) == (3, at())


def test_topic_messages_are_deserialized_to_typed_rows(spark):
    messages_df = spark.createDataFrame(
        [('{"from_address":"+44","to_country_dialing_code":"1"}',), ("junk",)],
        "m string",
    )
    [call] = round_trip_through_topic(messages_df, CALL_EVENTS.schema, "m")
    assert (
        call["from_address"],
        call["to_country_dialing_code"],
        call["record_ts"],
    ) == ("+44", 1, at())

    alerts_df = score_feed_windows(
        spark.createDataFrame([(1, "+44", at(), 30, 2, 4.25, 1.5)], ALERT_FEED.schema)
    )
    [alert] = round_trip_through_topic(
        alerts_df.select("message").union(messages_df), ALERT_FEED.schema, "message"
    )
    assert list(alert.values())[1:] == ["+44", at(), 30, 2, 4.25, 1.5]

    notes_df = spark.createDataFrame(
        [(1, "007", None, "text", at(microseconds=1), None)], CARE_NOTES.schema
    )
    assert round_trip_through_topic(notes_df, CARE_NOTES.schema) == collect_dicts(
        notes_df
    )


def test_parses_source_and_sink_addresses():
    topic = addresses.parse_source(
        "kafka://a:1,b:2/calls?start=latest&max_per_batch=9&kafka.security.protocol=SSL"
    )
    expected_options = {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "calls",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "9",
        "kafka.security.protocol": "SSL",
    }
    assert topic.reader_options().items() >= expected_options.items()
    assert addresses.parse_sink("kafka://a:1/out").writer_options().items() >= {
        ("topic", "out"),
        ("kafka.acks", "all"),
    }
    assert addresses.parse_source("hdfs://store/in?format=csv") == ExportFolder(
        "hdfs://store/in"
    )
    assert addresses.parse_sink("out?format=text") == Folder("out", "text")
    assert addresses.parse_sink("console:ALERT") == ConsoleSink("ALERT")
    for invalid_address in ("kafka://a:1", "in?start=middle", "in?format=xml"):
        with pytest.raises(ValueError):
            addresses.parse_source(invalid_address)


def test_model_token_is_read_from_environment_and_hidden_from_repr(spark, monkeypatch):
    monkeypatch.setenv(addresses.TOKEN_VARIABLE, "made-up")
    model = addresses.parse_model(spark, "https://model.invalid/chat?version=1")
    assert model.send.url == "https://model.invalid/chat?version=1"
    assert model.send.headers == {"Authorization": "Bearer made-up"}
    assert "made-up" not in repr(model)
    monkeypatch.setenv(addresses.HEADER_VARIABLE, "api-key")
    assert addresses.parse_model(spark, "https://model.invalid").send.headers == {
        "api-key": "made-up"
    }


def test_batch_write_fails_if_folder_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        Folder(str(tmp_path)).write(spark.range(1))


def test_rejects_output_written_under_another_checkpoint(spark, tmp_path):
    source = Folder(str(tmp_path / "topic"))
    output = Folder(str(tmp_path / "summaries"))
    append_stream_file(source.path, SIP_RAW, make_call_rows({"payload": "{}"}))
    summarise_calls(
        StreamJob(spark, str(tmp_path / "first"), Mode.CATCH_UP),
        source,
        output,
        ConsoleSink(),
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        summarise_calls(
            StreamJob(spark, str(tmp_path / "second"), Mode.CATCH_UP),
            source,
            output,
            ConsoleSink(),
        )


def test_job_counts_all_rows_when_console_output_is_truncated(
    spark, sample_dir, capsys
):
    report = ingest_calls(
        spark, SIP_RAW.folder(sample_dir), ConsoleSink("CALL"), ConsoleSink("BAD")
    )
    assert report["read"] == SIP_RAW.read(spark, sample_dir).count()
    assert "|CALL" in capsys.readouterr().out


def test_start_latest_skips_only_files_present_before_first_run(spark, tmp_path):
    source = Folder(str(tmp_path / "topic"), start="latest")
    output = Folder(str(tmp_path / "copy"))
    for record in make_call_rows({}, {}, {}):
        append_stream_file(source.path, SIP_RAW, [record])
        os.utime(f"{source.path}/part-0000.parquet", (time.time() - 60,) * 2)
        copy_messages(
            StreamJob(spark, str(tmp_path / "checkpoint"), Mode.CATCH_UP),
            source,
            output,
        )
    assert sorted(
        row["record_id"] for row in collect_dicts(output.read(spark, SIP_RAW.schema))
    ) == [2, 3]


def test_copy_repartitions_single_partition_evenly(spark, tmp_path):
    source = Folder(str(tmp_path / "topic"))
    output = Folder(str(tmp_path / "copy"))
    append_stream_file(source.path, SIP_RAW, make_call_rows(*[{}] * 4000))
    assert copy_messages(
        StreamJob(spark, str(tmp_path / "checkpoint"), Mode.DRAIN), source, output
    ) == {"copied": 4000}
    row_counts = [
        row["count"]
        for row in collect_dicts(
            spark.read.parquet(output.path).groupBy("_metadata.file_name").count()
        )
    ]
    assert len(row_counts) == 8 and max(row_counts) < 1.3 * min(row_counts)


def test_drain_consumes_entire_rate_limited_source_and_prevents_restart(
    spark, tmp_path
):
    source = Folder(str(tmp_path / "calls"), max_per_batch=1)
    output = Folder(str(tmp_path / "counts"))
    for call in make_call_rows(
        *({"from_address": "+44", "record_ts": at(hours=hour)} for hour in range(3))
    ):
        append_stream_file(source.path, CALL_EVENTS, [call])
    checkpoint = str(tmp_path / "checkpoint")
    assert count_sliding_windows(
        StreamJob(spark, checkpoint, Mode.DRAIN), source, output
    ) == {"windows": 9}
    with pytest.raises(ValueError, match="drained"):
        count_sliding_windows(
            StreamJob(spark, checkpoint, Mode.CATCH_UP), source, output
        )


def test_live_job_processes_files_added_while_running(spark, tmp_path):
    source = Folder(str(tmp_path / "topic"))
    seen_ids = []
    first, second = make_call_rows({}, {})

    def process_batch(batch_df, batch_id):
        seen_ids.extend(row.record_id for row in batch_df.collect())
        if len(seen_ids) > 1:
            raise RuntimeError("seen enough")
        append_stream_file(source.path, SIP_RAW, [second])

    append_stream_file(source.path, SIP_RAW, [first])
    job = StreamJob(spark, str(tmp_path / "checkpoint"), Mode.LIVE, interval_seconds=1)
    with pytest.raises(StreamingQueryException, match="seen enough"):
        job.for_each_batch(job.read(source, SIP_RAW.schema), process_batch)
    assert seen_ids == [1, 2] and not spark.streams.active


def test_versioned_table_ignores_duplicate_commits_and_deletes_only_its_own_old_versions(
    spark, tmp_path
):
    def open_table():
        return VersionedTable(spark, str(tmp_path), "value bigint", "part")

    def commit(table, version, **values):
        table.commit(
            version,
            spark.createDataFrame(list(values.items()), "part string, value bigint"),
        )

    commit(open_table(), 0, a=0)
    table = open_table()
    commit(table, 1, a=1, b=100)
    for version, value in [(2, 2), (3, 3), (4, 4), (4, -1)]:
        commit(table, version, a=value)
    assert sorted(row.value for row in table.read().collect()) == [4, 100]
    assert [row.value for row in table.read(["a"], before=4).collect()] == [3]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"version={version}" for version in (0, 1, 3, 4)
    ]
    assert table.outdated() == [0]
    with pytest.raises(ValueError, match="split by part"):
        VersionedTable(spark, str(tmp_path), "value bigint", "other").read()


def test_change_log_appends_each_batch_and_compacts_periodically(spark, tmp_path):
    log = ChangeLog(
        str(tmp_path),
        "key bigint, n bigint",
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )

    def merge_batch(batch_id, num_keys):
        log.merge(
            spark.range(0, num_keys, 1, 1).selectExpr("id AS key", "1L AS n"), batch_id
        )
        return sorted(
            spark.read.parquet(str(segment)).count()
            for segment in tmp_path.glob("changes_*")
        )

    assert [merge_batch(0, 100), merge_batch(1, 1), merge_batch(1, 1)] == [
        [100],
        [1, 100],
        [1, 100],
    ]
    assert [merge_batch(batch_id, 1) for batch_id in range(2, 9)][-1] == [1, 100]
    assert dict(log.read(spark).collect()) == {**dict.fromkeys(range(100), 1), 0: 9}
    assert log.changes(spark, before=8).filter("key = 0").first().n == 8


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    source = Folder(str(tmp_path / "topic"))
    output = Folder(str(tmp_path / "copy"))
    for index, record in enumerate(make_call_rows({}, {})):
        append_stream_file(source.path, SIP_RAW, [record])
        os.utime(
            f"{source.path}/part-{index:04}.parquet",
            (time.time() - index * 9 * 86_400,) * 2,
        )
        copy_messages(
            StreamJob(spark, str(tmp_path / "checkpoint"), Mode.CATCH_UP),
            source,
            output,
        )
    assert output.read(spark, SIP_RAW.schema).count() == 2


def test_folder_is_split_into_batches_only_when_it_exceeds_batch_size(spark, tmp_path):
    for _ in range(5):
        append_stream_file(tmp_path, SIP_RAW, make_call_rows({}))
    file_size = (tmp_path / "part-0000.parquet").stat().st_size
    assert [
        Folder(str(tmp_path)).in_batches_of(spark, file_size * n).max_per_batch
        for n in (0, 2, 5)
    ] == [1, 2, None]


def test_materialize_writes_to_shared_folder(spark):
    [path] = materialize(spark.range(0, 1, 1, 1)).inputFiles()
    assert files.get_shared_folder(spark).removeprefix("file:") in path


def test_only_short_lived_scratch_folders_are_deleted_on_exit(spark):
    long_lived_dir = files.create_scratch_folder(spark, "test")
    with files.short_lived_scratch():
        short_lived_dir = files.create_scratch_folder(spark, "test")
        assert files.exists(spark, short_lived_dir)
    assert files.exists(spark, long_lived_dir) and not files.exists(
        spark, short_lived_dir
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.get_shared_folder(cluster_session)
