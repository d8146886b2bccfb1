"""Tests for publishing and auditing CSV exports, checked against Python's ``csv`` module. All notes are synthetic."""

import csv
import io
import json
import re
import time
from datetime import UTC, datetime

import pytest

from tests.support import (
    assert_same_rows,
    read_json_lines,
    read_table,
    collect_dicts,
    run_sql,
)
from trunkwatch.operators import note_csv
from trunkwatch.operators.models import LiveModel
from trunkwatch.plans.inference.enrichment import enrich_note_folder
from trunkwatch.plans.notes import duckdb_sql, legacy, publishing
from trunkwatch.session import default_settings
from trunkwatch.sources.endpoints import Folder
from trunkwatch.sources.exports import ExportFolder
from trunkwatch.sources.tables import NOTE_CSV_LINES, NOTE_EXPORT_FILES
from trunkwatch.streaming.job import Mode, StreamJob


def read_export(export):
    text = io.StringIO(export["file_content"].decode("cp437"), newline="")
    header, *records = [record for record in csv.reader(text) if record] or [[]]
    return header, [
        {name: (record + [""] * len(header))[header.index(name)] for name in header}
        for record in records
    ]


def parse_date(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?", text, re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text).replace(tzinfo=UTC)
    except ValueError:
        return None


@pytest.fixture(params=["whole", "in_pieces"])
def file_sizes(request, monkeypatch):
    if request.param == "in_pieces":
        monkeypatch.setattr(note_csv, "LARGE_FILE_BYTES", 2)
        monkeypatch.setattr(note_csv, "RECORDS_PER_PIECE", 3)


def test_audit_reports_data_quality_issues_per_file(spark, data_dir, file_sizes):
    expected = []
    for export in read_table(data_dir, NOTE_EXPORT_FILES):
        header, records = read_export(export)
        bad_start, bad_promo_end = (
            sum(
                parse_date(record[name]) is None
                for record in records
                if record.get(name)
            )
            for name in ("START_x", "PROMO_END")
        )
        expected.append(
            {
                "file_id": export["file_id"],
                "valid_utf8": export["file_content"].decode(errors="ignore").encode()
                == export["file_content"],
                "missing_columns": [
                    name
                    for name in ("CAN", "cleaned_text_x", "X_NOTE_TYPE")
                    if name not in header
                ],
                "records": len(records),
                "incomplete": sum(
                    "" in (record.get("CAN"), record.get("cleaned_text_x"))
                    for record in records
                ),
                "bad_start": bad_start,
                "bad_promo_end": bad_promo_end,
            }
        )
    assert_same_rows(legacy.audit_note_export_files(spark, data_dir), expected)


def test_legacy_notes_get_defaults_row_indexes_and_nested_metadata(
    spark, data_dir, file_sizes
):
    expected = []
    for export in read_table(data_dir, NOTE_EXPORT_FILES):
        records = [
            {"CAN": f"CAN_{position:06}", **record}
            for position, record in enumerate(read_export(export)[1])
        ]
        valid_records = (
            record
            for record in records
            if record["CAN"] and record.get("cleaned_text_x")
        )
        expected += [
            {
                "file_id": export["file_id"],
                "row_index": row_index,
                "can": record["CAN"],
                "note_type": record.get("X_NOTE_TYPE", "SERVICE") or None,
                "text": record["cleaned_text_x"],
                "event_ms": round(
                    (
                        parse_date(record.get("START_x", "")) or export["modified_at"]
                    ).timestamp()
                    * 1000
                ),
            }
            for row_index, record in enumerate(valid_records, 1)
        ]
    started_ms = int(time.time() * 1000)
    published = collect_dicts(legacy.note_keyed_publish_job(spark, data_dir))
    for note in published:
        message = json.loads(note.pop("message"))
        assert message["metadata"].pop("generation_time") >= started_ms
        assert message == {
            **{name: note[name] for name in ("can", "note_type", "text")},
            "timestamp": note["event_ms"],
            "metadata": {"source": "csv_generator", "row_index": note["row_index"]},
        }
    assert_same_rows(published, expected)


def test_valid_lines_are_published_with_publish_timestamp(spark, data_dir):
    started_ms = int(time.time() * 1000)
    published = collect_dicts(publishing.build_published_note_messages(spark, data_dir))
    for note in published:
        message = json.loads(note.pop("message"))
        assert message.pop("timestamp") >= started_ms
        assert message == {name: note[name] for name in ("can", "note_type", "text")}
    assert_same_rows(published, run_sql(duckdb_sql.PUBLISHED_NOTES, data_dir))


def write_exports(tmp_path, **contents):
    (tmp_path / "exports").mkdir(exist_ok=True)
    for name, content in contents.items():
        (tmp_path / "exports" / f"{name}.csv").write_bytes(content)
    return ExportFolder(str(tmp_path / "exports"))


def make_text_folders(tmp_path, *names):
    return [Folder(str(tmp_path / name), "text") for name in names]


def test_large_export_preserves_line_numbers_across_splits(spark, tmp_path):
    exports = write_exports(
        tmp_path, large="\r\n".join(map(str, range(1, 3001))).encode(), small=b"1\n2"
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = exports.read(spark, NOTE_CSV_LINES.schema).collect()
    assert len({line.line_id for line in lines}) == 3002 and all(
        line.line_no == int(line.line_text) for line in lines
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    exports = write_exports(
        tmp_path,
        one=b'can,cleaned_text_x\r\n1,"a, b"\r\n\r\n',
        two=b"cleaned_text_x,CAN\nc,2",
        bad=b"CAN\n3",
    )
    output, bad_files = make_text_folders(tmp_path, "messages", "bad_files")
    assert publishing.publish_notes(spark, exports, output, bad_files) == {
        "sent": 2,
        "bad_files": 1,
    }
    assert {
        message["can"]: message["text"] for message in read_json_lines(output.path)
    } == {"1": "a, b", "2": "c"}
    [bad_file] = read_json_lines(bad_files.path)
    assert bad_file["file_name"].endswith("bad.csv") and bad_file[
        "missing_columns"
    ] == ["cleaned_text_x"]


def test_legacy_notes_preserve_order_and_are_transcoded_to_utf8(
    spark, tmp_path, file_sizes
):
    texts = [f"{number} €" for number in range(500)]
    content = "\n".join(["CAN,cleaned_text_x", *(f"007,{text}" for text in texts)])
    exports = write_exports(tmp_path, old=content.encode("cp1252"))
    output, warnings = make_text_folders(tmp_path, "messages", "warnings")
    report = legacy.publish_legacy_notes(
        spark, exports, output, warnings, encoding="cp1252"
    )
    assert report == {"sent": 500, "files_missing_columns": 1}
    assert [message["text"] for message in read_json_lines(output.path)] == texts


def test_folder_enrichment_reads_each_file_once_and_falls_back_to_keywords(
    spark, tmp_path
):
    model = LiveModel(
        lambda request, timeout: (
            (503, "") if "phone" in request else (200, '{"ORG": ["Field Desk"]}')
        )
    )
    [output] = make_text_folders(tmp_path, "results")
    for name, line in {
        "first": b"1,SALES,called the desk",
        "second": b"2,BILLING,phone bill of $5",
    }.items():
        exports = write_exports(
            tmp_path, **{name: b"CAN,X_NOTE_TYPE,cleaned_text_x\n" + line}
        )
        job = StreamJob(spark, str(tmp_path / "checkpoint"), Mode.CATCH_UP)
        assert enrich_note_folder(job, exports, model, output)["notes"] == 1
    actual = [
        (result["can"], result["ORG"], result["SERVICE"], result["AMOUNT"])
        for result in read_json_lines(output.path)
    ]
    assert sorted(actual) == [
        ("1", ["Field Desk"], [], []),
        ("2", [], ["telecom_service"], ["payment_related"]),
    ]
