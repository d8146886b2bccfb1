"""Streaming jobs match their reference SQL when input arrives incrementally across restarts and crashes."""

from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import (
    assert_same_rows,
    crash,
    append_stream_file,
    read_table,
    run_sql,
    get_reference_sql,
)
from trunkwatch.operators.models import RecordedModel
from trunkwatch.plans.calls import counts, ingest, raw_messages
from trunkwatch.plans.detection import live, threats
from trunkwatch.plans.fraud import watch
from trunkwatch.plans.inference import chain, enrichment, results
from trunkwatch.plans.notes import accounts, messages, publishing
from trunkwatch.sources import tables
from trunkwatch.sources.endpoints import Folder
from trunkwatch.streaming.job import Mode, StreamJob

# The middle split is small so that pending state from the first split must survive more than one restart.
SPLIT_FRACTIONS = (0, 0.34, 0.36, 1)


@dataclass
class RestartHarness:
    spark: SparkSession
    data_dir: str
    root: Path

    def folder(self, name):
        return Folder(str(self.root / name))

    def deliver(self, table, start, end):
        """Append a fraction of the table to its input stream in log order. Replies are ordered by ``sent_at``."""
        rows = sorted(
            read_table(self.data_dir, table),
            key=lambda row: row.get("sent_at") or next(iter(row.values())),
        )
        append_stream_file(
            self.root / table.name,
            table,
            rows[int(start * len(rows)) : int(end * len(rows))],
        )

    def job(self, mode, name="checkpoint", topic=None):
        partitions = topic and len(
            {row.get("topic_partition") for row in read_table(self.data_dir, topic)}
        )
        return StreamJob(self.spark, str(self.root / name), mode, partitions=partitions)

    def crash(self, name="checkpoint"):
        crash(self.root / name)

    def run_in_pieces(self, job_func, table, *args):
        """Run the job once per input split. The first run crashes, the second stops cleanly and the third drains."""
        for run_index, mode in enumerate([Mode.CATCH_UP, Mode.CATCH_UP, Mode.DRAIN]):
            self.deliver(table, *SPLIT_FRACTIONS[run_index : run_index + 2])
            job_func(
                self.job(mode, topic=table),
                replace(self.folder(table.name), max_per_batch=1),
                *args
            )
            if run_index == 0:
                self.crash()

    def assert_result_of(self, query, actual_df=None):
        expected = run_sql(get_reference_sql(query), self.data_dir)
        actual_df = (
            self.spark.read.parquet(self.folder("output").path)
            if actual_df is None
            else actual_df
        )
        assert_same_rows(actual_df.select(*expected[0]), expected)


@pytest.fixture
def trial(spark, awkward_dir, tmp_path):
    return RestartHarness(spark, awkward_dir, tmp_path)


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        (raw_messages.copy_messages, tables.SIP_RAW, raw_messages.raw_message_copy_job),
        (
            raw_messages.classify_messages,
            tables.SIP_RAW,
            raw_messages.message_classify_job,
        ),
        (counts.count_prefixes, tables.SIP_RAW, counts.call_prefix_counter_job),
        (
            counts.count_sliding_windows,
            tables.CALL_EVENTS,
            counts.sliding_prefix_counts_stream,
        ),
        (ingest.drop_repeated_calls, tables.CALL_EVENTS, ingest.call_dedup_stream),
        (
            watch.follow_caller_bursts,
            tables.CALL_EVENTS,
            watch.caller_burst_sessions_stream,
        ),
        (watch.match_callbacks, tables.CALL_EVENTS, watch.callback_matches_stream),
        (
            watch.flag_compromised_lines,
            tables.CALL_EVENTS,
            watch.compromised_line_alerts_stream,
        ),
        (messages.sample_notes, tables.NOTE_MESSAGES, messages.note_every_tenth_sample),
    ],
)
def test_single_sink_job_survives_restarts(trial, job, table, query):
    trial.run_in_pieces(job, table, trial.folder("output"))
    trial.assert_result_of(query)


@pytest.mark.parametrize(
    ("job", "query", "set_aside"),
    [
        (live.detect_call_spikes, live.call_anomaly_job, 11),
        (raw_messages.summarise_calls, raw_messages.call_summary_job, 6),
    ],
)
def test_job_with_dead_letter_sink_survives_restarts(trial, job, query, set_aside):
    trial.run_in_pieces(
        job, tables.SIP_RAW, trial.folder("output"), trial.folder("aside")
    )
    trial.assert_result_of(query)
    assert (
        trial.folder("aside").read(trial.spark, "record_id bigint").count() == set_aside
    )


def test_event_time_detector_survives_restarts(trial):
    sinks = trial.folder("output"), trial.folder("alerts")
    trial.run_in_pieces(live.detect_spikes_by_record_time, tables.CALL_EVENTS, *sinks)
    trial.assert_result_of(live.call_anomaly_event_time_job)
    scored_df, alerts_df = (
        sink.read(trial.spark, "is_anomaly boolean") for sink in sinks
    )
    assert 0 < alerts_df.count() == scored_df.filter("is_anomaly").count()


@pytest.mark.parametrize(
    ("job", "table", "key", "query"),
    [
        (
            enrichment.enrich_notes,
            tables.NOTE_MESSAGES,
            "record_id",
            enrichment.note_inference_job,
        ),
        (
            enrichment.relay_messages,
            tables.NOTE_MESSAGES,
            "record_id",
            enrichment.model_relay_job,
        ),
        (
            enrichment.enrich_note_folder,
            tables.NOTE_CSV_LINES,
            "line_id",
            enrichment.note_folder_inference_job,
        ),
        (
            threats.assess_alert_stream,
            tables.ALERT_FEED,
            "alert_id",
            threats.alert_threat_job,
        ),
    ],
)
def test_inference_job_survives_restarts(trial, job, table, key, query):
    reply_log = tables.ANALYST_REPLIES if key == "alert_id" else tables.MODEL_REPLIES
    trial.run_in_pieces(
        job,
        table,
        RecordedModel(reply_log.read(trial.spark, trial.data_dir), key),
        trial.folder("output"),
    )
    trial.assert_result_of(query)


@pytest.mark.parametrize(
    ("job", "table", "stored", "query"),
    [
        (
            counts.merge_window_counts,
            tables.CALL_EVENTS,
            counts.window_count_table,
            counts.window_counts_upsert_stream,
        ),
        (
            accounts.merge_latest_notes,
            tables.CARE_NOTES,
            accounts.latest_note_table,
            accounts.account_latest_note_upsert,
        ),
        (
            results.merge_inference_results,
            tables.MODEL_REPLIES,
            results.current_result_table,
            results.inference_result_upsert,
        ),
    ],
)
def test_upsert_job_survives_restarts(trial, job, table, stored, query):
    path = trial.folder("table").path
    trial.run_in_pieces(job, table, path)
    trial.assert_result_of(query, stored(path).read(trial.spark))


@pytest.mark.parametrize("leader", [0, 1])
@pytest.mark.parametrize(
    ("job", "inputs", "query"),
    [
        (
            raw_messages.route_dead_letters,
            (tables.SIP_RAW, tables.NOTE_MESSAGES),
            raw_messages.dead_letter_stream,
        ),
        (
            results.report_reply_timeouts,
            (tables.NOTE_MESSAGES, tables.MODEL_REPLIES),
            results.note_reply_timeouts_stream,
        ),
    ],
)
def test_two_stream_job_tolerates_lag_in_either_input(
    trial, job, inputs, query, leader
):
    for run_index, mode in enumerate([Mode.CATCH_UP, Mode.CATCH_UP, Mode.DRAIN]):
        trial.deliver(inputs[leader], *(0, 0.3, 0.9, 1)[run_index : run_index + 2])
        trial.deliver(inputs[1 - leader], *(0, 0, 0.5, 1)[run_index : run_index + 2])
        job(
            trial.job(mode, topic=inputs[0]),
            *(trial.folder(table.name) for table in inputs),
            trial.folder("output")
        )
        if run_index == 1:
            trial.crash()
    trial.assert_result_of(query)


def test_publishing_and_enrichment_restart_independently_with_incremental_input(trial):
    spark = trial.spark
    lines = tables.NOTE_CSV_LINES
    topic = trial.folder("topic")
    enriched = trial.folder("enriched")
    model = RecordedModel(tables.MODEL_REPLIES.read(spark, trial.data_dir), "line_id")
    for split_range, job_to_crash in [
        ((0.2, 0.3), "publish"),
        ((0, 0.2), "enrich"),
        ((0.3, 1), None),
    ]:
        trial.deliver(lines, *split_range)
        publishing.publish_note_stream(
            trial.job(Mode.CATCH_UP, "publish"), trial.folder(lines.name), topic
        )
        enrichment.enrich_notes(
            trial.job(Mode.CATCH_UP, "enrich"), topic, model, enriched
        )
        if job_to_crash:
            trial.crash(job_to_crash)
    output_dfs = topic.read(spark, tables.NOTE_MESSAGES.schema), enriched.read(
        spark, enrichment.ENRICHED_SCHEMA
    )
    reconciliation_df = chain.reconcile_file_counts(
        lines.read(spark, trial.data_dir), *output_dfs
    )
    trial.assert_result_of(chain.note_publish_to_inference_chain, reconciliation_df)
