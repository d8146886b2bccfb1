"""Tests that evaluate trained models on held-out data, with metrics computed independently of the jobs."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_call_rows,
    read_international_calls,
    is_foreign,
    read_table,
    collect_dicts,
    write_table,
)
from trunkwatch.functions.entities import LABELS
from trunkwatch.operators import word_tagger
from trunkwatch.plans.learning import entities, fraud_scores, note_types, rhythm
from trunkwatch.sources.endpoints import Folder
from trunkwatch.sources.tables import (
    CALL_EVENTS,
    CALLER_REVIEWS,
    CARE_NOTES,
    ENTITY_SPANS,
)


def run_training(spark, job, sources, tmp_path):
    """Run a training job and return its report, model path and output rows."""
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "output")
    return (
        job(spark, *sources, model_path, Folder(output_path)),
        model_path,
        collect_dicts(spark.read.parquet(output_path)),
    )


def assert_spans_match_texts(spans, texts):
    previous_end = defaultdict(int)
    for span in sorted(spans, key=lambda span: span["start_pos"]):
        note_id = span["note_id"]
        start = span["start_pos"]
        assert (
            span["span_text"]
            and texts[note_id].startswith(span["span_text"], start)
            and start >= previous_end[note_id]
        )
        previous_end[note_id] = start + len(span["span_text"])


def read_note_texts(data_dir):
    return {
        note["note_id"]: note["note_text"] for note in read_table(data_dir, CARE_NOTES)
    }


def test_tagger_finds_held_out_entities_without_label_leakage(
    spark, sample_dir, tmp_path
):
    sources = CARE_NOTES.folder(sample_dir), ENTITY_SPANS.folder(sample_dir)
    report, _, predicted = run_training(
        spark, entities.train_entity_tagger, sources, tmp_path
    )
    texts = read_note_texts(sample_dir)
    spans = read_table(sample_dir, ENTITY_SPANS)
    assert_spans_match_texts(predicted, texts)

    labelled_ids = {
        span["note_id"] for span in spans if texts.get(span["note_id"]) is not None
    }
    test_ids = {note_id for note_id in labelled_ids if note_id % 5 == 0}
    assert not {span["note_id"] for span in predicted} & (labelled_ids - test_ids)
    actual = {tuple(span.values()) for span in predicted if span["note_id"] in test_ids}
    expected = {
        tuple(span.values())
        for span in spans
        if span["note_id"] in test_ids and span["span_label"] in LABELS
    }
    assert report["f1"] == pytest.approx(
        2 * len(actual & expected) / (len(actual) + len(expected))
    )
    assert report["f1"] > 0.9

    corrupted_spans = [
        {**span, "span_label": "ORG"} if span["note_id"] % 5 == 0 else span
        for span in reversed(spans)
    ]
    write_table(tmp_path, ENTITY_SPANS, corrupted_spans)
    write_table(tmp_path, CARE_NOTES, read_table(sample_dir, CARE_NOTES))
    assert_same_rows(entities.entity_tagger_training(spark, str(tmp_path)), predicted)


def test_tagger_handles_overlapping_and_misaligned_spans(spark, awkward_dir):
    predicted = collect_dicts(entities.entity_tagger_training(spark, awkward_dir))
    assert_spans_match_texts(predicted, read_note_texts(awkward_dir))


def test_tagger_does_not_truncate_long_notes(spark, sample_dir, tmp_path):
    model_path = str(tmp_path / "model")
    word_tagger.train(
        CARE_NOTES.read(spark, sample_dir),
        ENTITY_SPANS.read(spark, sample_dir),
        model_path,
    )
    # Synthetic note text.
    text = (
        "Customer thanked us 😀.\n" * 5000
        + "Quoted home\u00a0internet at $12.36 a month. "
    )
    notes = CARE_NOTES.folder(
        write_table(
            tmp_path, CARE_NOTES, [{"note_id": 1, "note_text": text}, {"note_id": 2}]
        )
    )
    entities.apply_entity_tagger(
        spark, notes, model_path, Folder(str(tmp_path / "spans"))
    )
    spans = collect_dicts(spark.read.parquet(str(tmp_path / "spans")))
    assert_spans_match_texts(spans, {1: text})
    assert {("SERVICE", "home\u00a0internet"), ("AMOUNT", "$12.36")} <= {
        (s["label"], s["span_text"]) for s in spans
    }


def test_note_classifier_is_accurate_and_saved_model_reproduces_predictions(
    spark, sample_dir, tmp_path
):
    sources = [CARE_NOTES.folder(sample_dir)]
    report, model_path, rows = run_training(
        spark, note_types.train_note_classifier, sources, tmp_path
    )
    notes = [
        note
        for note in read_table(sample_dir, CARE_NOTES)
        if (note["note_text"] or "").strip()
    ]
    labels = {
        note["note_id"]: (note["note_type"] or "").strip(" ").upper() or None
        for note in notes
    }
    expected_labels = {
        note_id: label
        for note_id, label in labels.items()
        if label is None or note_id % 5 == 0
    }
    assert {row["note_id"]: row["known_type"] for row in rows} == expected_labels
    assert all(0 <= row["confidence"] <= 1 for row in rows)
    accuracy = np.mean(
        [
            row["predicted_type"] == row["known_type"]
            for row in rows
            if row["known_type"]
        ]
    )
    assert report["accuracy"] == pytest.approx(accuracy) and accuracy > 0.86

    note_types.apply_note_classifier(
        spark, *sources, model_path, Folder(str(tmp_path / "again"))
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "again")),
        [row for row in rows if not row["known_type"]],
    )


def test_note_classifier_handles_single_class(spark, tmp_path):
    notes = [
        {"note_id": 1, "note_type": " sales", "note_text": "offer"},
        {"note_id": 2, "note_text": "1 2 3"},
    ]
    predictions_df = note_types.note_type_classifier(
        spark, write_table(tmp_path, CARE_NOTES, notes)
    )
    assert collect_dicts(predictions_df) == [
        {"note_id": 2, "known_type": None, "predicted_type": "SALES", "confidence": 1.0}
    ]


def test_note_classifier_handles_hundreds_of_classes(spark, tmp_path):
    labels = [
        "".join(chr(ord("a") + int(digit)) for digit in str(index))
        for index in range(600)
    ]
    notes = [
        {
            "note_id": 5 * index + is_train,
            "note_type": label,
            "note_text": f"about {label}",
        }
        for index, label in enumerate(labels)
        for is_train in (0, 1)
    ]
    rows = collect_dicts(
        note_types.note_type_classifier(spark, write_table(tmp_path, CARE_NOTES, notes))
    )
    assert len(rows) == 600 and all(
        row["predicted_type"] == row["known_type"] for row in rows
    )


def test_forecast_uses_full_history(spark):
    counts = [
        ("+44", day, hour, 1040 if day < 10 else 1000)
        for day in range(40)
        for hour in range(24)
    ]
    history_df = spark.createDataFrame(
        counts, "country_prefix string, day bigint, hour int, calls bigint"
    )
    forecast = [
        row.forecast_calls for row in rhythm.forecast_day(history_df, 40).collect()
    ]
    assert forecast == pytest.approx([1010] * 24, abs=2)


def test_fraud_scorer_ranks_held_out_addresses_without_label_leakage(
    spark, large_sample_dir, tmp_path
):
    calls = CALL_EVENTS.folder(large_sample_dir)
    reviews = read_table(large_sample_dir, CALLER_REVIEWS)
    sources = calls, CALLER_REVIEWS.folder(large_sample_dir)
    report, model_path, rows = run_training(
        spark, fraud_scores.train_fraud_scorer, sources, tmp_path
    )
    addresses = {
        call[col]
        for call in read_table(large_sample_dir, CALL_EVENTS)
        for col in ("from_address", "to_address")
    }
    assert sorted(row["address"] for row in rows) == sorted(
        filter(is_foreign, addresses)
    )

    labelled = sorted(
        (r["review_id"], r["address"], r["verdict"])
        for r in reviews
        if r["verdict"] in ("fraud", "clean")
    )
    latest = {address: (review_id, verdict) for review_id, address, verdict in labelled}
    test_scores = {
        row["address"]: row["score"] for row in rows if row["split"] == "test"
    }
    assert set(test_scores) == {
        address
        for address in filter(is_foreign, addresses & set(latest))
        if latest[address][0] % 5 == 0
    }
    fraud, clean = (
        [test_scores[a] for a in test_scores if latest[a][1] == verdict]
        for verdict in ("fraud", "clean")
    )
    auc = (np.sign(np.subtract.outer(fraud, clean)).mean() + 1) / 2
    assert report["area_under_roc"] == pytest.approx(auc) and auc > 0.9

    fraud_scores.apply_fraud_scorer(
        spark, calls, model_path, Folder(str(tmp_path / "applied"))
    )
    assert dict(spark.read.parquet(str(tmp_path / "applied")).collect()) == {
        r["address"]: r["score"] for r in rows
    }

    corrupted_reviews = [
        (
            {**r, "verdict": "fraud"}
            if r["address"] in test_scores and r["verdict"] == "clean"
            else r
        )
        for r in reviews
    ]
    sources = calls, CALLER_REVIEWS.folder(
        write_table(tmp_path, CALLER_REVIEWS, corrupted_reviews)
    )
    assert_same_rows(
        run_training(
            spark, fraud_scores.train_fraud_scorer, sources, tmp_path / "again"
        )[2],
        rows,
    )


@pytest.mark.parametrize(
    "verdicts", [[], ["fraud"], ["clean", "clean"], ["fraud", "clean"]]
)
def test_fraud_scores_are_valid_with_few_or_no_labels(spark, tmp_path, verdicts):
    write_table(
        tmp_path,
        CALL_EVENTS,
        make_call_rows(
            {"from_address": "+91"}, {"from_address": "+93", "to_address": "+92"}
        ),
    )
    reviews = [
        {"review_id": n, "address": f"+9{n}", "verdict": verdict}
        for n, verdict in enumerate(verdicts, 1)
    ]
    rows = collect_dicts(
        fraud_scores.caller_fraud_scores(
            spark, write_table(tmp_path, CALLER_REVIEWS, reviews)
        )
    )
    assert len(rows) == 3 and all(0 <= row["score"] <= 1 for row in rows)


def test_forecast_beats_previous_day_and_zero_baselines_without_leakage(
    spark, sample_dir, tmp_path
):
    calls = read_international_calls(sample_dir)
    counts = Counter(
        (
            c["from_address"][:4],
            c["record_ts"].replace(minute=0, second=0, microsecond=0),
        )
        for c in calls
    )
    cutoff = max(hour for _, hour in counts).replace(hour=0)
    rows = collect_dicts(
        rhythm.prefix_hourly_forecast(spark, sample_dir).orderBy(
            "country_prefix", "hour_start"
        )
    )
    assert [tuple(row.values())[:4] for row in rows] == [
        (prefix, hour, counts[prefix, hour], counts[prefix, hour - timedelta(days=1)])
        for prefix in sorted({prefix for prefix, hour in counts if hour < cutoff})
        for hour in (cutoff + timedelta(hours=offset) for offset in range(24))
    ]
    actual, naive, forecast = np.array([tuple(row.values())[2:] for row in rows]).T
    assert forecast.min() >= 0
    assert abs(forecast - actual).mean() < 0.8 * min(
        abs(naive - actual).mean(), actual.mean()
    )

    clamped_calls = [
        {**call, "record_ts": min(call["record_ts"], cutoff)} for call in calls
    ]
    rerun_df = rhythm.prefix_hourly_forecast(
        spark, write_table(tmp_path, CALL_EVENTS, clamped_calls)
    )
    assert [
        row["forecast_calls"]
        for row in collect_dicts(rerun_df.orderBy("country_prefix", "hour_start"))
    ] == list(forecast)


def test_profiles_are_assigned_to_nearest_centroid(spark, data_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for call in read_international_calls(data_dir):
        hourly_counts[call["from_address"][:4]][call["record_ts"].hour] += 1
    profiles = {
        prefix: counts / counts.sum()
        for prefix, counts in hourly_counts.items()
        if counts.sum() >= 24
    }
    rows = collect_dicts(rhythm.prefix_rhythm_clusters(spark, data_dir))
    assert {row["country_prefix"]: row["calls"] for row in rows} == {
        prefix: hourly_counts[prefix].sum() for prefix in profiles
    }

    members = defaultdict(list)
    for row in rows:
        members[row["cluster"]].append(row["country_prefix"])
    assert len(members) == 4 and all(
        name == min(prefixes) for name, prefixes in members.items()
    )
    centroids = {
        name: np.mean([profiles[prefix] for prefix in prefixes], axis=0)
        for name, prefixes in members.items()
    }
    for row in rows:
        distances = {
            name: np.linalg.norm(profiles[row["country_prefix"]] - centroid)
            for name, centroid in centroids.items()
        }
        assert row["distance"] == pytest.approx(distances[row["cluster"]], abs=1e-9)
        assert row["distance"] <= min(distances.values()) + 1e-9


def test_duplicate_profiles_reduce_cluster_count(spark, tmp_path):
    hour_by_prefix = {"+5": 1, "+6": 1, "+7": 2}
    calls = [
        {"from_address": prefix, "record_ts": at(hours=hour)}
        for prefix, hour in hour_by_prefix.items()
    ]
    rows = collect_dicts(
        rhythm.prefix_rhythm_clusters(
            spark, write_table(tmp_path, CALL_EVENTS, make_call_rows(*calls * 24))
        )
    )
    assert {row["country_prefix"]: row["cluster"] for row in rows} == {
        "+5": "+5",
        "+6": "+5",
        "+7": "+7",
    }
