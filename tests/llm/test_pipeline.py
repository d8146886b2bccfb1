"""The email address in these documents is synthetic test data."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.samples import DOCUMENT_SCHEMA, edit_words, prose
from trunkwatch.llm.queries import load_vocabulary
from trunkwatch.operators.materialize import materialize

CLEAN_DOCS = [
    (n, prose(n, 120, lang), lang, "small" if n < 8 else "large", 0)
    for n, lang in enumerate(["aa", "bb"] * 60)
]
UNLABELLED_DOCS = [
    (200, f"{prose(200, 40_000, 'bb')} jo@example.org", None, None, None),
    (None, prose(201), None, "", 1),
]
REJECTED_DOCS = [
    (300, None, "aa", "", None),
    (301, "", None, "", 0),
    (302, "1", "aa", "", 1),
    (303, "жук", None, "", 3),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (400, *CLEAN_DOCS[1][1:]),
    (401, edit_words(CLEAN_DOCS[2][1], 60), *CLEAN_DOCS[2][2:]),
]


@pytest.fixture(scope="module")
def stage_results(spark):
    rows = [
        (*row, "a", "b", "c")
        for row in CLEAN_DOCS + UNLABELLED_DOCS + REJECTED_DOCS + DUPLICATE_DOCS
    ]
    results = [
        spark.createDataFrame(
            rows, f"{DOCUMENT_SCHEMA}, score string, copy string, row string"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    return results


def count_ids(rows):
    return Counter(row[0] for row in rows)


def test_all_stages_except_last_preserve_schema_and_colliding_columns(stage_results):
    for result in stage_results[1:-1]:
        assert result.dtypes == stage_results[0].dtypes
        assert {row[-3:] for row in result.collect()} == {("a", "b", "c")}


def test_drops_texts_with_undetectable_language_and_fills_missing_labels(stage_results):
    rows = stage_results[1].collect()
    assert count_ids(rows) == count_ids(CLEAN_DOCS + UNLABELLED_DOCS + DUPLICATE_DOCS)
    assert {row.doc_id: row.lang for row in rows if row.doc_id in (200, None)} == {
        200: "bb",
        None: "aa",
    }


def test_deduplication_keeps_one_document_per_cluster(stage_results):
    assert count_ids(stage_results[2].collect()) == count_ids(
        CLEAN_DOCS + UNLABELLED_DOCS
    )


def test_only_pii_is_masked(stage_results):
    expected = {
        row[0]: row[1].replace("jo@example.org", "[EMAIL]")
        for row in CLEAN_DOCS + UNLABELLED_DOCS
    }
    rows = stage_results[3].collect()
    assert {row.doc_id: row.text for row in rows} == expected and all(
        row.n_chars == len(row.text) for row in rows
    )


def test_small_source_is_upsampled_and_all_mixed_documents_are_tokenized(stage_results):
    mixed = stage_results[4].collect()
    assert sum(row.source == "small" for row in mixed) > 8
    encoded = (
        load_vocabulary().encode(pa.array([row.text for row in mixed])).to_pylist()
    )
    expected = Counter(
        (row.doc_id, *token_ids) for row, token_ids in zip(mixed, encoded, strict=True)
    )
    assert (
        Counter((row.doc_id, *row.token_ids) for row in stage_results[5].collect())
        == expected
    )


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = spark.createDataFrame(
        [(1, "word", None, None, 4), (2, "42", None, None, 2)], DOCUMENT_SCHEMA
    )
    assert count_ids(
        corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ) == {1: 1}


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.count() == 0 and encoded.columns[-2:] == ["token_ids", "n_tokens"]
