"""Tests for distinct caller counts in the traffic rollup. All call records are synthetic."""

import random

from tests.support import (
    assert_same_rows,
    at,
    make_call_rows,
    run_sql,
    get_reference_sql,
    write_table,
)
from trunkwatch.plans.calls.traffic import call_traffic_rollup
from trunkwatch.sources.tables import CALL_EVENTS


def test_callers_are_aggregated_before_rollup_expand(spark, sample_dir, capsys):
    call_traffic_rollup(spark, sample_dir).explain()
    after_expand, before_expand = capsys.readouterr().out.split("Expand")
    assert "from_address" not in after_expand
    assert (
        before_expand.count("FileScan") == 1
        and "partial_count" in before_expand.split("Window [")[1]
    )


def test_counts_distinct_callers_across_days_countries_and_zones_with_nulls_and_duplicates(
    spark, tmp_path
):
    rng = random.Random(0)
    choices = {
        "from_address": [
            None,
            "",
            "+1306",
            " +44",
            *["+44"] * 15,
            *(f"+49{number}" for number in range(60)),
        ],
        "record_ts": [None, at(hours=6, microseconds=-1), at(hours=6), at(days=2)],
        "from_country_code": [None, "", "DE", "de"],
        "capture_zone": [None, "", "east"],
    }
    random_calls = (
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(600)
    )
    calls = make_call_rows(
        *random_calls, {"from_address": None, "record_ts": at(days=9)}
    )
    data_dir = write_table(tmp_path, CALL_EVENTS, calls + calls[:50])
    assert_same_rows(
        call_traffic_rollup(spark, data_dir),
        run_sql(get_reference_sql(call_traffic_rollup), data_dir),
    )
