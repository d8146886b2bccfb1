"""Tests for the physical plan properties needed at scale, such as predicate pushdown and scan and shuffle counts."""

import re
from datetime import date

import pytest

from tests.support import make_call_rows, append_stream_file
from trunkwatch.operators.call_records import parse_calls
from trunkwatch.operators.models import MESSAGE_LIMITS, RecordedModel
from trunkwatch.plans import all_queries
from trunkwatch.plans.detection.backfill import filter_calls_by_date_range
from trunkwatch.sources.endpoints import Folder
from trunkwatch.sources.tables import CALL_EVENTS, MODEL_REPLIES, SIP_RAW


@pytest.fixture
def explain(spark, sample_dir, capsys):
    def get_plan(df_or_query):
        df = (
            all_queries()[df_or_query](spark, sample_dir)
            if isinstance(df_or_query, str)
            else df_or_query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def count_plan_nodes(plan, name):
    return len(re.findall(rf"(?m)^\(\d+\) {name}", plan))


def test_detector_pushes_down_filters_and_aggregates_before_shuffle(explain):
    plan = explain("volte_anomaly_alerts")
    assert (
        "EqualTo(direction,Terminating)" in plan
        and "StringStartsWith(from_address,+)" in plan
    )
    assert (
        "struct<record_ts:timestamp,from_address:string,direction:string,service_provider:string>"
        in plan
    )
    assert count_plan_nodes(plan, "Exchange") == 2 and "partial_count" in plan


@pytest.mark.parametrize(
    "query",
    ["anomaly_threshold_sweep", "time_mode_alert_comparison", "top_prefixes_hourly"],
)
def test_multiple_call_aggregations_share_one_scan(explain, query):
    assert count_plan_nodes(explain(query), "Scan parquet") == 1


@pytest.mark.parametrize(
    "query",
    ["call_field_completeness", "inference_health_windows", "model_version_comparison"],
)
def test_json_is_parsed_once_without_python_udfs(explain, query):
    plan = explain(query)
    assert plan.count("parseJson") == 1 and "Python" not in plan


def test_call_messages_are_parsed_once(spark, sample_dir, explain):
    assert explain(parse_calls(SIP_RAW.read(spark, sample_dir))).count("parseJson") == 1


def test_backfill_date_range_is_pushed_down(spark, sample_dir, explain):
    plan = explain(
        filter_calls_by_date_range(
            CALL_EVENTS.read(spark, sample_dir), date(2025, 3, 5), date(2025, 3, 5)
        )
    )
    assert "GreaterThanOrEqual(record_ts," in plan and "LessThan(record_ts," in plan


def test_small_batch_pushes_id_range_down_to_reply_log_scan(spark, sample_dir, explain):
    model = RecordedModel(MODEL_REPLIES.read(spark, sample_dir), "record_id")
    plan = explain(model.ask(spark.range(40, 50), "id", None, MESSAGE_LIMITS))
    assert "GreaterThanOrEqual(record_id,40), LessThanOrEqual(record_id,49)" in plan


def test_top_n_limit_is_applied_before_shuffle(explain):
    assert count_plan_nodes(explain("alert_top_callers"), "WindowGroupLimit") == 2


def test_source_is_repartitioned_only_when_it_has_few_files(spark, explain, tmp_path):
    def append_files_and_count_shuffles(num_files):
        for _ in range(num_files):
            append_stream_file(tmp_path, SIP_RAW, make_call_rows({}))
        return count_plan_nodes(
            explain(Folder(str(tmp_path)).read(spark, SIP_RAW.schema, spread=True)),
            "Exchange",
        )

    assert [
        append_files_and_count_shuffles(1),
        append_files_and_count_shuffles(20),
    ] == [1, 0]
