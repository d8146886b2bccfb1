import math
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tests.llm.samples import collect_sorted, prose, create_texts_df
from trunkwatch.llm import queries
from trunkwatch.llm.language_id import identify_languages, fit_language_profiles

LABELLED_SCHEMA = "text string, lang string"


def classify(spark, profiles, texts):
    rows = collect_sorted(identify_languages(create_texts_df(spark, texts), profiles))
    return [row.lang_pred for row in rows], [row.score for row in rows]


def extract_features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def classify_by_brute_force(training_rows, texts):
    """Yield the language and score of each text from exact word and n-gram counts. Texts must be lowercase words."""
    backoff_orders = (0, 5, 4, 3, 2, 1)
    languages = sorted({row[1] for row in training_rows})
    counts = defaultdict(Counter)
    for text, language in training_rows:
        for order in backoff_orders:
            counts[order, language].update(
                feature
                for word in text.split()
                for feature in extract_features(word, order)
            )
    totals = {key: feature_counts.total() for key, feature_counts in counts.items()}
    min_frequency = {
        order: min(
            min(counts[order, language].values()) / totals[order, language]
            for language in languages
        )
        for order in backoff_orders
    }

    def log_frequency(feature, order, language):
        return math.log(
            counts[order, language][feature] / totals[order, language]
            or min_frequency[order] / 10
        )

    def score_word(word):
        for order in backoff_orders:
            if known_features := [
                f
                for f in extract_features(word, order)
                if any(f in counts[order, lang] for lang in languages)
            ]:
                return {
                    lang: fmean(
                        log_frequency(feature, order, lang)
                        for feature in known_features
                    )
                    for lang in languages
                }

    for text in texts:
        word_scores = list(filter(None, map(score_word, text.split())))
        log_likelihoods = {
            language: sum(scores[language] for scores in word_scores)
            for language in languages
        }
        best = max(log_likelihoods, key=log_likelihoods.get)
        yield best, len(word_scores) / len(text.split()) / sum(
            math.exp(value - log_likelihoods[best])
            for value in log_likelihoods.values()
        )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (prose(seed, language=language), language)
        for seed in range(20)
        for language in ("aa", "bb")
    ]
    return fit_language_profiles(
        spark.createDataFrame(
            [*rows, (None, "cc"), ("12", "cc"), ("жук", None)], LABELLED_SCHEMA
        )
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    rows = queries.document_languages(spark, sample_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )


def test_scores_known_words_by_frequency_and_unseen_words_by_ngram_backoff(spark):
    rows = [("tip tip tip stone", "aa"), ("tip stones stones stones", "bb")]
    profiles = fit_language_profiles(spark.createDataFrame(rows, LABELLED_SCHEMA))
    languages, scores = classify(
        spark, profiles, ["tip", "TIP, tip!", "stone", "stoned", "o"]
    )
    assert languages == ["aa", "aa", "aa", "bb", "bb"]
    assert scores[:3] == pytest.approx([3 / 4, 9 / 10, 10 / 11])


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("head_entries", [0, 600, 2**19])
def test_matches_brute_force_for_any_in_memory_head_size(spark, head_entries):
    training_rows = [
        (prose(seed, language=language), language)
        for seed in range(20)
        for language in ("aa", "bb")
    ]
    mixed_texts = [
        f"{prose(seed, seed % 5)} {prose(seed, seed % 4 + 1, 'bb')}"
        for seed in range(10, 70)
    ]
    # Frequent words of one language are outweighed by rare words of the other.
    rare_word_text = " ".join(
        ["th"] * 30 + [word for word in prose(3, 400, "bb").split() if len(word) > 8]
    )
    texts = [
        *mixed_texts,
        rare_word_text,
        "th " * 200 + "жук unseenword",
        training_rows[0][0],
        "erer",
        "qqe жук",
        "erz",
    ]
    languages, scores = zip(*classify_by_brute_force(training_rows, texts), strict=True)
    profiles = fit_language_profiles(
        spark.createDataFrame(training_rows, LABELLED_SCHEMA), head_entries=head_entries
    )
    assert classify(spark, profiles, texts) == (
        list(languages),
        pytest.approx(scores, abs=1e-5),
    )


def test_texts_without_letters_are_undetermined_and_unseen_scripts_score_zero(
    spark, profiles
):
    texts = [None, "", " 12 ?! ́", "жук 漢字", prose(1, 200_000, "bb"), "th" * 300_000]
    rows = collect_sorted(identify_languages(create_texts_df(spark, texts), profiles))
    assert profiles.languages == ["aa", "bb"]
    assert [(row.lang_pred, row.score) for row in rows[:5]] == [("und", 0)] * 3 + [
        ("aa", 0),
        ("bb", 1),
    ]
    assert rows[5].lang_pred == "aa"


def test_preserves_duplicate_rows_and_overwrites_colliding_columns(spark, profiles):
    row = (None, prose(99, language="bb"), "old", 7, "kept")
    df = spark.createDataFrame(
        [row, row],
        "doc_id long, text string, score string, annotation int, `a.b` string",
    )
    assert (
        list(map(tuple, identify_languages(df, profiles).collect()))
        == [(None, row[1], 1, 7, "kept", "bb")] * 2
    )


def test_dropping_text_column_does_not_change_results(spark, profiles):
    df = create_texts_df(
        spark, [None, "", "unseenword", "unseenword", prose(1), prose(2, language="bb")]
    )
    expected_df = identify_languages(df, profiles).drop("text")
    assert collect_sorted(
        identify_languages(df, profiles, keep_text=False)
    ) == collect_sorted(expected_df)


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    profiles = fit_language_profiles(empty_df)
    assert classify(spark, profiles, ["word"]) == (["und"], [0])
    assert identify_languages(empty_df, profiles).count() == 0
