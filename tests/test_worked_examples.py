"""Boundary tests for queries, using small synthetic inputs and hand-computed results. Time 0 is a Wednesday."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import sqrt

import pytest

from tests.support import (
    ALL_TABLES,
    assert_same_rows,
    at,
    make_call_rows,
    collect_dicts,
    write_table,
)
from trunkwatch.plans import all_queries

# Eleven windows with 1 call and one with 13: the mean is 2 and the standard deviation is sqrt(11).
SPIKE_COUNTS = {**dict.fromkeys(range(11), 1), 11: 13}
SPIKE_UPPER_BOUND = 2 + 3 * sqrt(11)
JUST_BEFORE_START = at(microseconds=-1)


def make_traffic(address, counts, **fields):
    """Generate calls one second apart from a mapping of five-minute window index to call count."""
    times = (
        at(minutes=5 * window, seconds=second)
        for window, count in counts.items()
        for second in range(count)
    )
    return [{"from_address": address, "record_ts": time, **fields} for time in times]


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def calls(*groups):
    return {
        "call_events": make_call_rows(*(call for group in groups for call in group))
    }


def notes(columns, rows, spans=()):
    """Build the note and entity span tables. Note IDs start at 1; spans are (note ID, position, label, text)."""
    note_rows = table(
        f"note_id {columns}", *((note_id, *row) for note_id, row in enumerate(rows, 1))
    )
    return {
        "care_notes": note_rows,
        "entity_spans": table("note_id start_pos span_label span_text", *spans),
    }


def messages(*payloads):
    return make_call_rows(
        *(
            {"payload": payload, "record_ts": at(seconds=-n)}
            for n, payload in enumerate(payloads)
        )
    )


def replies(columns, *rows):
    indexed_rows = enumerate(table(columns, *rows), 1)
    return {
        "model_replies": [
            {"reply_id": n, "sent_at": at(seconds=n), "elapsed_ms": 1, **row}
            for n, row in indexed_rows
        ]
    }


def alerts(*rows):
    columns = "alert_id country_prefix window_end prev_calls calls rolling_average rolling_deviation"
    return {
        "alert_feed": table(
            columns, *((n, "+44", at(), 0, *row) for n, row in enumerate(rows, 1))
        )
    }


def analysis(content):
    return json.dumps(
        {"choices": [{"message": {"content": content}}], "usage": {"prompt_tokens": 7}}
    )


EXAMPLES = {
    "anomaly_episodes": (
        calls(
            make_traffic("+44", {**dict.fromkeys(range(36), 1), 11: 13, 23: 14, 36: 13})
        ),
        [
            ("+44", at(minutes=55), at(minutes=120), 2, 27, 14),
            ("+44", at(minutes=180), at(minutes=185), 1, 13, 13),
        ],
    ),
    "alert_detection_delay": (
        calls(make_traffic("+44", SPIKE_COUNTS)),
        [("+44", at(hours=1), 13, at(minutes=55, seconds=10), 2, 290_000)],
    ),
    "alert_review_outcomes": (
        {
            **calls(
                make_traffic("+4411", {**SPIKE_COUNTS, 11: 7}),
                make_traffic("+4412", {11: 4}),
                make_traffic("+4413", {11: 2}),
            ),
            "caller_reviews": table(
                "review_id address verdict",
                *[
                    (1, "+4411", "clean"),
                    (2, "+4411", "fraud"),
                    (3, "+4411", "unsure"),
                    (4, "+4412", "clean"),
                ],
            ),
        },
        [("+441", at(hours=1), 13, 7, 4, 2)],
    ),
    "deviation_spike_alerts": (
        calls(make_traffic("+44", SPIKE_COUNTS), make_traffic("+49", {0: 50})),
        [("+44", at(hours=1), 13, 2.0, 11.0, 11 / sqrt(12), 2 + 33 / sqrt(12))],
    ),
    "trailing_baseline_alerts": (
        calls(
            make_traffic("+44", {**dict.fromkeys(range(12), 6), 12: 12}),
            make_traffic("+49", {**dict.fromkeys(range(12), 6), 99: 13}),
            make_traffic("+33", SPIKE_COUNTS),
        ),
        [
            ("+44", at(minutes=65), 12, 6.0, 0.0, 6.0, "WARNING"),
            ("+49", at(minutes=500), 13, 6.0, 0.0, 6.0, "CRITICAL"),
        ],
    ),
    "zero_filled_anomaly_alerts": (
        calls(
            make_traffic("+44", {0: 10, 12: 12}), make_traffic("+49", {1: 10, 12: 12})
        ),
        [("+44", at(minutes=65), 12, 0, 1.0, sqrt(11), 1 + 3 * sqrt(11))],
    ),
    "seasonal_baseline_alerts": (
        calls(
            make_traffic("+44", {0: 12, 864: 13}),
            make_traffic("+49", {0: 12, 864: 12}),
            make_traffic("+33", {863: 50}),
        ),
        [("+44", at(hours=72), 13, 4.0)],
    ),
    "toll_fraud_destination_alerts": (
        calls(
            *(
                make_traffic(
                    caller, counts, to_address="+8821", direction="Originating"
                )
                for caller, counts in [
                    (None, {**SPIKE_COUNTS, 11: 7}),
                    ("+1b", {11: 3}),
                    ("+1a", {11: 3}),
                ]
            ),
            make_traffic("+1c", {11: 9}, to_address="+8821", direction="Terminating"),
        ),
        [("+882", at(hours=1), 13, SPIKE_UPPER_BOUND, 2, "+1a")],
    ),
    "caller_fanout_hourly": (
        calls(
            *(
                make_traffic("+15", {n: 2}, to_address=f"+{n}", capture_zone="z")
                for n in range(11)
            ),
            make_traffic("+15", {0: 1}),
            *(make_traffic("+16", {n + 2: 1}, to_address=f"+{n}") for n in range(11)),
        ),
        [("+15", at(), 23, 11, 1, at(), at(minutes=50, seconds=1))],
    ),
    "sequential_dialing_runs": (
        calls(
            *(
                make_traffic("+44", {n: 1}, to_address=f"+{to}")
                for n, to in enumerate("1 2 3 4 7 8 8 x 9 10 11".split())
            )
        ),
        [(5, "+44", 7, 11, 6, at(minutes=20), at(minutes=50))],
    ),
    "caller_country_mismatch": (
        calls(
            table(
                "from_address from_country_dialing_code",
                *(("+441", code) for code in (44, 4412, 49, None)),
            )
        ),
        [("+441", 3, 2, 2 / 3, 49)],
    ),
    "lure_callback_rates": (
        calls(
            *(
                make_traffic("+882", {0: 1}, to_address=callee, direction="Terminating")
                for callee in ("+11", "+12", "+13")
            ),
            make_traffic("+11", {6: 2}, to_address="+882", direction="Originating"),
            make_traffic("+12", {0: 1}, to_address="+882", direction="Originating"),
        ),
        [("+882", 3, 1, 3, 1, 1 / 3)],
    ),
    "probe_clock_drift": (
        calls(
            table(
                "capture_zone arrived_at",
                ("a", at(seconds=-2)),
                ("a", at(seconds=-9)),
                ("b", at()),
            )
        ),
        [("a", at(hours=-1), 2, 2, 9000)],
    ),
    "foreign_country_window_counts": (
        calls(
            table(
                "from_address from_country_code",
                ("+1", "ca"),
                ("+44", "ca"),
                ("+44", "CA"),
                (None, "GB"),
            )
        ),
        [("ca", at(), 2, 1)],
    ),
    "window_count_labels": (
        calls(
            table("from_address arrived_at", ("+44", JUST_BEFORE_START), ("+15", at()))
        ),
        [
            (
                "+44",
                at(minutes=-5),
                at(),
                1,
                "Window[2025-03-04 17:55:00.000 to 2025-03-04 18:00:00.000] +44: 1 calls",
            )
        ],
    ),
    "international_call_log": (
        calls(
            table(
                "from_address arrived_at",
                ("+44123", at(hours=6, microseconds=-1)),
                (" +44", at()),
            )
        ),
        [
            (
                1,
                "+441",
                "+44123",
                None,
                None,
                "2025-03-04 23:59:59.999",
                date(2025, 3, 4),
            )
        ],
    ),
    "call_traffic_rollup": (
        calls(
            table(
                "from_address capture_zone", ("+44", "z"), ("+44", None), (None, None)
            )
        ),
        [
            (3, date(2025, 3, 4), None, "z", 1, 1, 1),
            (3, date(2025, 3, 4), None, None, 2, 1, 1),
            (2, date(2025, 3, 4), None, None, 3, 2, 1),
            (1, date(2025, 3, 4), None, None, 3, 2, 1),
            (0, None, None, None, 3, 2, 1),
        ],
    ),
    "heavy_callers_approx": (
        calls(
            make_traffic("", {0: 3}),
            make_traffic(None, {0: 9}),
            *(make_traffic(f"+{n}", {0: 1}) for n in range(1497)),
        ),
        [("", 3, 1500)],
    ),
    "call_json_ingest": (
        {
            "sip_raw": messages(
                '{"from_address": 12345678901234567890.5, "from_country_dialing_code": "044", "from_country_code": '
                '1E400, "from_country": {"b": [15550001234.0], "a": "1"}, "to_country_dialing_code": 2147483648}',
                '{"from_address": "x", "from_address": true, "from_country_dialing_code": 1.0, "from_country": null}',
                "[]",
            )
        },
        [
            (
                1,
                at(),
                "12345678901234567890.5",
                44,
                "1E400",
                '{"b":[15550001234.0],"a":"1"}',
                *[None] * 10,
            ),
            (2, at(seconds=-1), "true", *[None] * 13),
        ],
    ),
    "topic_throughput_progress": (
        {"sip_raw": messages("é", None, "abc")},
        [
            ("sip_raw", at(hours=-1), 2, 3, 2 / 3600, 2),
            ("sip_raw", at(), 1, 2, 1 / 3600, 3),
        ],
    ),
    "note_message_ingest": (
        {
            "note_messages": messages(
                '{"can": 7.50, "note_type": null, "text": [], "metadata": {"source": 1, "row_index": 2}}',
                '{"can": null, "note_type": " a", "text": "t", "timestamp": "12"}',
                '{"can": "1", "text": "no type"}',
            )
        },
        [
            (1, "7.50", "UNKNOWN", "", 1_741_132_800_000, None, 2, None),
            (2, "null", " a", "t", 12, None, None, None),
        ],
    ),
    "note_replay_dedup": (
        {
            "note_messages": messages(
                '{"can":7,"note_type":"a","text":"t"}',
                '{"text":"t","can":"7","note_type":"a"}',
            )
        },
        [(2, "7", "a", "t", 2, at(seconds=-1), at())],
    ),
    "note_keyword_entities": (
        notes("note_text", [("HeadPHONES for $5",), (None,)]),
        [(1, ["telecom_service"], [], ["payment_related"]), (2, [], [], [])],
    ),
    "note_entity_grouping_job": (
        notes(
            "note_text",
            [("text",), (" ",)],
            [
                (1, 9, "ORG", "a"),
                (1, 2, "ORG", "b"),
                (1, 2, "ORG", "B"),
                (1, 20, "ORG", "b"),
                (1, 0, "org", "c"),
            ],
        ),
        [(1, [], [], [], [], [], ["B", "b", "a"], [])],
    ),
    "account_credit_amounts": (
        notes(
            "can start_ts",
            [("7", at(days=-4)), ("", at())],
            [(1, 0, "AMOUNT", "$1,200.50")] * 2
            + [(1, 9, "AMOUNT", "Ninety nine dollars"), (1, 30, "AMOUNT", "$1.5")],
        ),
        [("7", date(2025, 3, 1), 3, 1, 129_950, 120_050)],
    ),
    "account_entity_profile": (
        notes(
            "can note_type start_ts",
            [
                ("7", " sales", at()),
                ("7", "BILLING", None),
                ("7", "", at(days=1)),
                (None, "SALES", at()),
            ],
            [
                (1, 0, "SERVICE", "TV"),
                (2, 0, "SERVICE", "tv"),
                (2, 5, "SERVICE", "Fibre"),
            ],
        ),
        [("7", 3, at(), at(days=1), "BILLING", ["fibre", "tv"], [])],
    ),
    "repeat_issue_contacts": (
        notes(
            "can start_ts",
            [
                ("7", at()),
                ("7", at(days=7)),
                ("7", at(days=7)),
                ("7", at(days=14, microseconds=1)),
            ],
            [
                (1, 0, "ISSUE", "Echo"),
                *((note_id, 0, "ISSUE", "echo") for note_id in (2, 3, 4)),
            ],
        ),
        [(2, "echo", "7", 1, 604_800), (3, "echo", "7", 2, 0)],
    ),
    "service_issue_pairs": (
        notes(
            "",
            [],
            [
                (note_id, 0, "SERVICE", service)
                for note_id, service in [(1, "TV"), (1, "tv"), (2, "fax"), (3, "tv")]
            ]
            + [(1, 5, "ISSUE", "echo"), (2, 5, "ISSUE", "jam")],
        ),
        [("tv", "echo", 1, 1, 1, 2.0), ("fax", "jam", 1, 1, 1, 2.0)],
    ),
    "top_entities_weekly": (
        notes(
            "can start_ts",
            [("7", at(days=-2)), ("", at(days=5, microseconds=-1))],
            [(2, 0, "ORG", "F"), *((1, 0, "ORG", name) for name in "fedcba")],
        ),
        [
            (date(2025, 3, 3), "ORG", rank, name, 1 + (name == "f"), 1)
            for rank, name in enumerate("fabcd", 1)
        ],
    ),
    "issue_spike_alerts": (
        notes(
            "start_ts",
            [(JUST_BEFORE_START,)] * 12,
            [(n, 0, "ISSUE", "Outage") for n in range(1, 13)]
            + [(n, 9, "ISSUE", "echo") for n in range(1, 11)] * 2,
        ),
        [("outage", date(2025, 3, 4), 12, 1.0, 1 + 3 * sqrt(11))],
    ),
    "promo_end_contact_curve": (
        notes(
            "can start_ts promo_end",
            [
                ("7", JUST_BEFORE_START, at()),
                ("7", at(), at(hours=9)),
                ("", at(days=6), at()),
                ("7", at(days=7), at()),
            ],
            [(2, 0, "AMOUNT", "$1"), (2, 5, "AMOUNT", "$2")],
        ),
        [(-1, 1, 1, 0, 0.0), (0, 2, 1, 1, 0.5), (1, 1, 1, 0, 0.0)],
    ),
    "model_reply_entities": (
        replies(
            "status body",
            (200, '{"ORG": ["a", 1.50, null, {}], "org": ["b"]}'),
            (500, '{"ORG": ["c"]}'),
        ),
        [
            (1, "ORG", position, entity, None, None)
            for position, entity in enumerate(["a", "1.50", "null", ""], 1)
        ],
    ),
    "inference_peak_in_flight": (
        replies(
            "sent_at elapsed_ms",
            (at(seconds=-1), 3000),
            (at(), 0),
            (at(seconds=1), 1000),
            (at(seconds=2), 9),
        ),
        [
            (at(hours=-1), 1, 1, at(seconds=-1), False),
            (at(), 3, 2, at(seconds=1), False),
        ],
    ),
    "inference_retry_outcomes": (
        replies(
            "record_id status body",
            (1, 503, ""),
            (1, 503, ""),
            (1, 200, "{}"),
            (2, 503, ""),
        ),
        [("http_errors", 2, 1, 0.5)],
    ),
    "inference_timeout_sweep": (
        replies("elapsed_ms status body", (1000, 200, "{}"), (100, 500, "{}")),
        [
            (500, 2, 0, 1, 300.0),
            *(
                (timeout_ms, 2, 1, 0, 550.0)
                for timeout_ms in (1000, 2000, 5000, 8000, 10_000, 30_000)
            ),
        ],
    ),
    "alert_json_messages": (
        alerts((14, 1.005, 2.0)),
        [
            (
                1,
                True,
                "WARNING",
                '{"country_prefix":"+44","calls":14,"prev_calls":0,"rolling_average":"1.01","rolling_deviation":"2.00",'
                '"threshold":"6.00","upper_bound":"7.01","is_anomaly":true,"timestamp":1741132800000,'
                '"severity":"WARNING"}',
            )
        ],
    ),
    "threat_daily_summary": (
        {
            **alerts((1, 0.0, 0.0), (20, 0.0, 0.0), (300, 0.0, 0.0)),
            "analyst_replies": table(
                "reply_id alert_id elapsed_ms status body",
                (1, 1, 30_000, 200, analysis("Moderate, if not SEVERE")),
                (2, 1, 5, 200, analysis("fine")),
                (3, 2, 30_001, 200, analysis("critical")),
            ),
        },
        [
            (date(2025, 3, 5), "CRITICAL", 1, 1, 1, 7),
            (date(2025, 3, 5), "UNKNOWN", 2, 1, 320, 0),
        ],
    ),
}


def run_on(spark, folder, name, rows_by_table):
    for source_table in ALL_TABLES:
        write_table(folder, source_table, rows_by_table.get(source_table.name, []))
    return collect_dicts(all_queries()[name](spark, str(folder)))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                run_on, spark, tmp_path_factory.mktemp("example"), name, input_tables
            )
            for name, (input_tables, _) in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    rows = results[name].result()
    assert rows
    assert_same_rows(
        rows, [dict(zip(rows[0], values, strict=True)) for values in EXAMPLES[name][1]]
    )


def test_chat_request_contains_prompt_with_statistics_rounded_half_up(spark, tmp_path):
    [row] = run_on(
        spark, tmp_path, "alert_chat_requests", alerts((14, 1234.005, 0.125))
    )
    assert row["prompt"].split("\n")[2:5] == [
        "Current Calls: 14",
        "Average Calls: 1234.01",
        "Standard Deviation: 0.13",
    ]
    assert json.loads(row["request_body"])["messages"][1] == {
        "role": "user",
        "content": row["prompt"],
    }
