"""Small synthetic test tables covering the edge cases that the schemas allow.

The data has skewed keys, timestamps on and around window boundaries, non-contiguous ids, unordered rows
and deliberately malformed messages.
"""

import json
import random

from tests.support import at, write_table
from trunkwatch.functions.entities import LABELS
from trunkwatch.sources import tables

GATEWAY_ADDRESS = "+9990000001"
ADDRESSES = [GATEWAY_ADDRESS] * 8 + [
    "+9990000002",
    "+8881",
    "+88",
    "+",
    "+15550001",
    "+15550002",
    " +777",
    "",
    "anon",
    None,
]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " \t\n",
    "plain",
    "[1, 2]",
    "null",
    "12",
    '"x"',
    "{'a': 1}",
    ' {"can": "1"',
    '{"a":1} x',
    "{}",
]
EDGE_CASE_VALUES = [
    None,
    "",
    " padded ",
    17,
    -5,
    "-5",
    "007",
    True,
    [],
    {"b": [1], "a": None},
    "[1]",
    "~x~",
    'é "q" \\ 😀',
]
TEXTS = [
    None,
    "",
    " \u00a0\n",
    "Paid $5 for HEADPHONES",
    "a problem, 20 Dollars",
    "x" * 49 + "😀😀",
    "complaint\nagain",
]
EQUIVALENT_NOTE_PAYLOADS = [
    '{"can":"17","note_type":"A","text":"same"}',
    '{"text":"s\\u0061me","can":17,"note_type":"A"}',
]
ENTITIES = ["Outage", "outage", "outage ", "TV", "é", "z", ""]
AMOUNTS = [
    "$1,200.50",
    "45 Dollars",
    "twenty five dollars",
    "Ten dollars",
    "$5.5",
    " $5",
    "$5\n",
    "twenty ten dollars",
]


def _random_time_near_boundary(rng, minutes):
    return at(
        minutes=minutes,
        seconds=rng.choice([0, 0, 30, 150, 299]),
        microseconds=rng.choice([0, 0, -1, 1, 999]),
    )


def _assign_offsets_and_partitions(rng, rows):
    """Assign non-contiguous record ids in arrival order, and skew about half of the rows onto one partition."""
    rows.sort(key=lambda row: row["arrived_at"])
    for index, row in enumerate(rows):
        row.update(
            {"record_id": 7 * index - 20, "topic_partition": rng.choice([0, 0, 1, 2])}
        )
    return rows


def call_events(rng):
    rows = []

    def add_call(event_time, caller, callee, direction="Terminating"):
        delay = rng.choice([0] * 24 + [-4, -7200, 30, 330, 3600, 3600.000001, 9000])
        rows.append(
            {
                "record_ts": event_time,
                "arrived_at": at(seconds=(event_time - at()).total_seconds() + delay),
                "from_address": caller,
                "to_address": callee,
                "from_country_dialing_code": rng.choice([None, 1, 88, 999, 8881234]),
                "from_country_code": rng.choice([None, "", "ca", "CA", "US", "XA"]),
                "call_id": rng.choice(
                    [None, "", "hot", "hot", f"id{rng.randrange(400)}"]
                ),
                "capture_zone": rng.choice([None, "north", "north", "north", "south"]),
                "direction": rng.choice([direction] * 18 + [None, direction.lower()]),
                "service_provider": rng.choice(
                    ["volte-a"] * 12 + ["VoLTE", "pstn", None]
                ),
            }
        )

    for day in (0, 1, 4):
        for window in range(40):
            minutes = day * 1440 + 1380 + window * 5
            for _ in range(
                {14: 70, 26: 200, 27: 90, 38: 30}.get(window, rng.choice([0, 6, 8, 9]))
            ):
                add_call(
                    _random_time_near_boundary(rng, minutes),
                    rng.choice(ADDRESSES),
                    rng.choice([*ADDRESSES, f"+1555{window}"]),
                )
            for _ in range({15: 40, 30: 14}.get(window, 2)):
                callee = rng.choice(
                    [GATEWAY_ADDRESS, GATEWAY_ADDRESS, f"+7{day}{window}"]
                )
                add_call(
                    _random_time_near_boundary(rng, minutes),
                    rng.choice(["+15550001"] * 5 + [None]),
                    callee,
                    "Originating",
                )
    for hour, callees in enumerate(
        [["+5101"] * 10, [f"+5{number}1" for number in range(10, 35)], ["+5201"] * 30]
    ):
        for callee in callees:
            add_call(
                _random_time_near_boundary(rng, 4320 + hour * 60),
                "+15550002",
                callee,
                "Originating",
            )
    dialed_number = 15_000
    for step in range(600):
        dialed_number += rng.choice([0, 1, 1, 1, 1, 1, 1, 2, -1]) if step < 300 else 1
        add_call(at(days=2, seconds=step // 40), GATEWAY_ADDRESS, f"+{dialed_number}")
    return _assign_offsets_and_partitions(rng, rows)


def sip_raw(rng):
    rows = []
    for window in range(30):
        for _ in range(70 if window in (8, 25) else 8):
            message = {
                "from_address": rng.choice(ADDRESSES),
                "probe": {"from_address": "+555"},
            }
            keys = [
                "from_location",
                "to_address",
                "capture_zone",
                "from_country_dialing_code",
                "CALL_ID",
            ]
            message.update(
                {key: rng.choice(EDGE_CASE_VALUES) for key in rng.sample(keys, 3)}
            )
            payload = json.dumps(
                message, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
            )
            event_time = _random_time_near_boundary(rng, 1400 + window * 5)
            rows.append(
                {"record_ts": event_time, "arrived_at": event_time, "payload": payload}
            )
    edge_case_payloads = NON_OBJECT_PAYLOADS + [
        json.dumps({"from_address": value}) for value in EDGE_CASE_VALUES
    ]
    rows += [
        {"record_ts": at(), "arrived_at": at(minutes=1450), "payload": payload}
        for payload in edge_case_payloads
    ]
    return _assign_offsets_and_partitions(rng, rows)


def caller_reviews(rng):
    addresses = [*ADDRESSES, "+15020", "+7015", "+600"]
    verdicts = ["fraud", "clean", "Fraud", None]
    return [
        {
            "review_id": review_id,
            "address": rng.choice(addresses),
            "verdict": rng.choice(verdicts),
        }
        for review_id in range(80)
    ]


def alert_feed(rng):
    statistics = [0.0, 0.005, 0.125, 1.005, 2.675, 5.0, 9.995, 1234567.891]
    return [
        {
            "alert_id": alert_id,
            "country_prefix": rng.choice(["+999", "+8", '+"é']),
            "window_end": at(minutes=rng.choice([0, -5, 1435, 1440])),
            "calls": rng.choice([0, 10, 11, 20, 40, 41]),
            "prev_calls": rng.randrange(5),
            "rolling_average": rng.choice(statistics),
            "rolling_deviation": rng.choice(statistics),
        }
        for alert_id in range(150)
    ]


def analyst_replies(rng):
    contents = [
        "Not SEVERE",
        "high risk, moderate",
        "high-risk",
        "Moderately so",
        "fine",
        None,
        5,
        ["critical"],
    ]
    choices = [
        [{"message": {"content": content}}, {"message": {"content": "severe"}}]
        for content in contents
    ]
    usages = [
        None,
        {"prompt_tokens": 7, "completion_tokens": "3"},
        {"prompt_tokens": 1.5, "completion_tokens": 2},
    ]

    def random_body():
        reply_choices = rng.choice(
            [*choices, [], [None], [{"message": {}}], "[1]", {"0": 1}]
        )
        return json.dumps({"choices": reply_choices, "usage": rng.choice(usages)})

    return [
        {
            "reply_id": reply_id,
            "alert_id": rng.choice([3, rng.randrange(160), rng.randrange(160)]),
            "elapsed_ms": rng.choice([5, 5, 30000, 30001]),
            "status": rng.choice([200, 200, 200, 500, None]),
            "body": (
                random_body()
                if rng.random() < 0.85
                else rng.choice(NON_OBJECT_PAYLOADS)
            ),
        }
        for reply_id in range(400)
    ]


def note_csv_lines(rng):
    headers = [
        "CAN,X_NOTE_TYPE,cleaned_text_x",
        " cleaned_TEXT_x\t,can,can,x_note_type",
        "CAN,cleaned_text_x",
        '"CAN",cleaned_text_x',
        "\ufeffCAN,cleaned_text_x",
        "",
        None,
    ]
    fragments = [
        "001",
        "CAN_7",
        "",
        " ",
        '"a, b"',
        '"',
        '""',
        " phone $ ",
        "\tProblem",
        ",",
        ",",
        ",",
        ",",
        "é",
    ]
    rows = []
    for file_index, header in enumerate(headers):
        lines = [
            "".join(rng.choices(fragments, k=rng.randrange(9)))
            for _ in range(200 if file_index == 0 else 40)
        ]
        for line_no, text in enumerate([header, *lines, header], 1):
            if text is not None:
                row = {
                    "file_name": f"{file_index}.csv",
                    "landed_at": at(minutes=file_index),
                    "line_no": line_no,
                }
                rows.append({**row, "line_id": len(rows), "line_text": text})
    return rows


def note_export_files(rng):
    headers = [
        "CAN,X_NOTE_TYPE,cleaned_text_x,START_x,PROMO_END",
        '\n"cleaned_text_x",START_x',
        "CAN,CAN",
        "can,x",
    ]
    fields = [
        "001",
        "",
        " ",
        '""',
        '"a, ""b""\r\n\nc"',
        'x"y',
        '"q"r',
        "é░",
        "2025-03-09 02:30:00",
        "2024-02-29",
    ]
    fields += [
        "2025-02-29",
        "2025-03-09 24:00:00",
        "2025-3-9",
        "0000-01-01",
        "2025-01-01T00:00:00",
    ]
    contents = [
        b"",
        b"\r\n\n",
        headers[0].encode(),
        b'CAN,cleaned_text_x\n1,"never closed\n2,b',
    ]
    for header in headers * 3:
        records = [",".join(rng.choices(fields, k=rng.randrange(7))) for _ in range(40)]
        contents.append(
            rng.choice(["\n", "\r\n"])
            .join([header, *records])
            .encode(rng.choice(["cp437", "utf-8"]))
        )
    return [
        {
            "file_id": file_id,
            "file_name": f"{file_id}.csv",
            "modified_at": at(hours=file_id),
            "file_content": content,
        }
        for file_id, content in enumerate(contents)
    ]


def note_messages(rng):
    def random_payload():
        if rng.random() < 0.3:
            return rng.choice(EQUIVALENT_NOTE_PAYLOADS)
        message = {
            "can": rng.choice(EDGE_CASE_VALUES),
            "note_type": rng.choice(EDGE_CASE_VALUES),
            "text": rng.choice(TEXTS + EDGE_CASE_VALUES),
            "timestamp": rng.choice(
                [1741132800000, "1741132800001", "soon", None, 1.5, -3]
            ),
            "metadata": rng.choice(
                [
                    None,
                    "x",
                    {
                        key: rng.choice(EDGE_CASE_VALUES)
                        for key in ("source", "row_index")
                    },
                ]
            ),
        }
        message.pop(rng.choice([*message, *[None] * 10]), None)
        return json.dumps(message)

    payloads = NON_OBJECT_PAYLOADS + [random_payload() for _ in range(500)]
    return _assign_offsets_and_partitions(
        rng,
        [
            {
                "arrived_at": _random_time_near_boundary(rng, rng.randrange(90)),
                "payload": payload,
            }
            for payload in payloads
        ],
    )


def model_replies(rng, messages, lines):
    def random_body():
        entity_values = [
            [],
            [],
            ["tv", "tv"],
            ["$5", None, 3, True, [1], {"a": 1}, "[x", "~"],
            None,
            '["x"]',
            {},
        ]
        return json.dumps(
            {
                label: rng.choice(entity_values)
                for label in rng.sample([*LABELS, "issue"], 6)
            }
        )

    rows = []
    for reply_id in range(2400):
        message = messages[30] if reply_id % 3 == 0 else rng.choice(messages)
        foreign_key = rng.choice(
            [{"record_id": message["record_id"]}] * 8 + [{"record_id": 2}, {}]
        )
        if reply_id % 4 == 1:
            foreign_key = {"line_id": rng.choice(lines)["line_id"]}
        sent_offset_seconds = (
            message["arrived_at"] - at()
        ).total_seconds() + rng.choice([0, 0, 2, 2.000001, -1, 60])
        rows.append(
            {
                **foreign_key,
                "reply_id": reply_id,
                "sent_at": at(seconds=sent_offset_seconds),
                "elapsed_ms": rng.choice(
                    [-5, 0, 40, 40, 41, 1000, 5000, 5001, 8000, 8001, 10000]
                ),
                "status": rng.choice([200, 200, 200, 200, 503, None]),
                "body": (
                    random_body()
                    if rng.random() < 0.8
                    else rng.choice(NON_OBJECT_PAYLOADS)
                ),
                "error_text": rng.choice([None, 'no "route"']),
                "model_version": rng.choice([None, "a", "a", "b"]),
            }
        )
    return rows


def care_notes(rng):
    def random_timestamp():
        day_boundary = at(
            days=rng.choice([-40, -7, -2, 0, 0, 0, 7, 14]),
            microseconds=rng.choice([0, -1, 1]),
        )
        return rng.choice(
            [None, None, day_boundary, day_boundary, at(days=40, hours=9)]
        )

    return [
        {
            "note_id": note_id,
            "can": rng.choice(
                [None, "", "001", "001", "001", "1", f"{rng.randrange(40):03}"]
            ),
            "note_type": rng.choice(
                [None, "", " ", "billing", " BILLING ", "SALES", "\tSALES"]
            ),
            "note_text": rng.choice(TEXTS),
            "start_ts": random_timestamp() or random_timestamp(),
            "promo_end": random_timestamp(),
        }
        for note_id in range(400)
    ]


def entity_spans(rng):
    def random_span():
        label = rng.choice(
            [*LABELS, "ISSUE", "ISSUE", "ISSUE", "SERVICE", "issue", "DATE"]
        )
        return {
            "note_id": rng.choice([11, rng.randrange(450), rng.randrange(450)]),
            "start_pos": rng.randrange(4),
            "span_label": label,
            "span_text": rng.choice(AMOUNTS if label == "AMOUNT" else ENTITIES),
        }

    return [random_span() for _ in range(1800)]


def write_edge_case_tables(output_dir, seed=1):
    rng = random.Random(seed)
    messages = note_messages(rng)
    lines = note_csv_lines(rng)
    rows_by_table = {
        tables.CALL_EVENTS: call_events(rng),
        tables.SIP_RAW: sip_raw(rng),
        tables.CALLER_REVIEWS: caller_reviews(rng),
        tables.ALERT_FEED: alert_feed(rng),
        tables.ANALYST_REPLIES: analyst_replies(rng),
        tables.NOTE_CSV_LINES: lines,
        tables.NOTE_EXPORT_FILES: note_export_files(rng),
        tables.NOTE_MESSAGES: messages,
        tables.MODEL_REPLIES: model_replies(rng, messages, lines),
        tables.CARE_NOTES: care_notes(rng),
        tables.ENTITY_SPANS: entity_spans(rng),
    }
    for table, rows in rows_by_table.items():
        write_table(output_dir, table, rng.sample(rows, len(rows)))
    return str(output_dir)
