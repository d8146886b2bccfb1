"""All names, addresses, numbers and credentials in this file are synthetic test data."""

import dataclasses
import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from tests.llm.samples import collect_sorted, prose, create_texts_df
from trunkwatch.llm import pii, queries, skip_chain
from trunkwatch.llm.pii_examples import make_examples


def passes_luhn(digits):
    doubled = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def find_reference_matches(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit_pii_tagger(create_texts_df(spark, [None, *map(prose, range(400))]))


def tagged(tagger, text):
    return [(span.kind, text[span.start : span.end]) for span in tagger.tag([text])[0]]


def test_linear_time_patterns_match_reference_regexes():
    fragments = [
        *"a@.._- +()😀",
        "a@b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2.3.4",
        "4111111111111111",
        "4111 ",
        "+1 555 ",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(20_000)
    ]
    assert all(
        pii.pattern_spans(text) == find_reference_matches(text) for text in texts
    )
    assert {span.kind for text in texts for span in pii.pattern_spans(text)} == set(
        pii.PATTERN_KINDS
    )


def test_patterns_match_on_any_line_but_never_across_lines():
    fragments = [
        *"a@. -+\n\n\r\u2028",
        "a@b.c",
        "1",
        "1.2.3.4",
        "4111 1111",
        "4111111111111111",
        "+1 555 0109",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(5000)]
    assert all(
        pii.pattern_spans(text) == find_reference_matches(text) for text in texts
    )


def test_sample_spans_include_pattern_matches_and_secrets_with_few_false_positives(
    spark, sample_dir
):
    documents = collect_sorted(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    false_positives = 0
    for document, row in zip(
        documents,
        collect_sorted(queries.personal_data_spans(spark, sample_dir)),
        strict=True,
    ):
        matches = find_reference_matches(document.text)
        serialized = ",".join("{}:{}:{}".format(*match) for match in matches)
        assert row[1:5] == tuple(
            sum(match[0] == kind for match in matches) for kind in pii.PATTERN_KINDS
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        if re.search('password=|token = "', document.text):
            assert "secret:" in row.spans
        else:
            false_positives += row.spans != serialized and "AKIA" not in document.text
    assert false_positives <= 1


def test_held_out_examples_are_tagged_accurately(tagger):
    texts, spans = make_examples(
        [prose(seed, 30) for seed in range(1000, 1300)], 300, seed=5
    )

    def get_labelled_words(spans_by_text):
        indexed = (
            (i, span)
            for i, text_spans in enumerate(spans_by_text)
            for span in text_spans
        )
        word_re = re.compile(r"\w+")
        return {
            (i, kind, match.start())
            for i, (kind, *bounds) in indexed
            for match in word_re.finditer(texts[i], *bounds)
        }

    expected = get_labelled_words(spans)
    predicted = get_labelled_words(tagger.tag(texts))
    assert len(expected & predicted) >= 0.96 * max(len(expected), len(predicted))


def test_name_is_tagged_far_from_its_cue_but_not_across_texts(tagger):
    without_cue = f"{prose(1, 3000)}\nthen Okonkwo left Lisbon, and OKONKWO signed"
    with_cue = f"we met Dr. Okonkwo there\n{without_cue}"
    assert tagged(tagger, with_cue) == [
        ("person", "Okonkwo"),
        ("person", "Okonkwo"),
        ("person", "OKONKWO"),
    ]
    assert tagger.tag([with_cue, without_cue])[1] == []


def test_single_cue_propagates_to_all_mentions_but_repetition_alone_tags_nothing(
    tagger,
):
    mentions = "".join(f"{prose(seed, 9)} Okonkwo " for seed in range(60))
    assert (
        tagged(tagger, f"{mentions}and so Dr. Okonkwo left")
        == [("person", "Okonkwo")] * 61
    )
    assert tagged(tagger, mentions + "That " * 200) == []


def test_ordinary_words_skip_feature_extraction_and_message_passing(
    tagger, monkeypatch
):
    featurized_counts, node_counts = [], []
    features = skip_chain._TokenGraph.features
    pass_messages = skip_chain._EdgeGroup.pass_messages

    def spy_features(*args):
        hashes = features(*args)
        featurized_counts.append(len(hashes[0]))
        return hashes

    def spy_pass_messages(edges, beliefs):
        node_counts.append(beliefs.shape[1])
        pass_messages(edges, beliefs)

    monkeypatch.setattr(skip_chain._TokenGraph, "features", spy_features)
    monkeypatch.setattr(skip_chain._EdgeGroup, "pass_messages", spy_pass_messages)
    text = f"{prose(1, 2000)} Dr. Okonkwo {prose(2, 2000)} Okonkwo {prose(3, 2000)}"
    assert tagged(tagger, text) == [("person", "Okonkwo")] * 2
    assert sum(featurized_counts) < 100 and max(node_counts) < 100


@pytest.mark.parametrize("min_probability", [0, 0.01, 0.5, 0.9])
@pytest.mark.parametrize("model", ["learned", "long spans", "small letters"])
def test_token_pruning_does_not_change_labels(tagger, model, min_probability):
    if model == "long spans":
        weights = tagger.weights.copy()
        label_ids = np.arange(1, len(tagger.kinds) + 1)
        weights[label_ids, label_ids] = weights[0, 0] + 6
        tagger = dataclasses.replace(tagger, weights=weights)
    elif model == "small letters":
        examples, spans = make_examples([prose(seed, 12) for seed in range(200)], 200)
        tagger = skip_chain.SkipChainCrf.fit(
            [example.lower() for example in examples], spans
        )
    texts, _ = make_examples(
        [f"{prose(seed, 150)}\n{prose(seed + 1, 50)}" for seed in range(150)],
        150,
        seed=7,
    )
    texts += [
        "",
        "\n",
        "?!",
        "a",
        "Dr.",
        "Okonkwo",
        "漢字 ١٢٣ é" * 9,
        " ".join(texts[:40]),
    ]

    graph = skip_chain._TokenGraph(texts)
    active_features = [
        tagger.features.get_indexer(hashes)
        for hashes in graph.features(graph.all_words)
    ]
    beliefs, _ = skip_chain._run_belief_propagation(
        graph, active_features, tagger.weights
    )
    expected = np.where(
        beliefs[1:].max(0) >= min_probability, beliefs[1:].argmax(0) + 1, 0
    )
    actual = skip_chain._LabelledTokenGraph(
        texts, tagger.tag(texts, min_probability), tagger.kinds
    ).truth.argmax(0)
    assert expected.any() and np.array_equal(actual, expected)


def test_null_empty_and_duplicate_rows_without_cues_are_kept_with_no_spans(
    spark, tagger
):
    rows = [(None, None), (1, ""), (1, "\n"), (2, "plain words"), (2, "plain words")]
    result_df = pii.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), tagger
    )
    assert list(map(tuple, result_df.collect())) == [(*row, []) for row in rows]
    assert tagger.tag([]) == [] and tagger.tag([""]) == [[]]


@pytest.mark.parametrize(
    ("text", "tolerance"), [("Ann b\nc d Ann", 1e-5), ("Ann b c d Ann", 0.02)]
)
def test_marginals_are_exact_on_trees_and_approximate_on_loopy_graphs(text, tolerance):
    weights = np.random.default_rng(0).normal(size=(11, 3)).astype(np.float32)
    chain = weights[:3]
    skip = weights[3:6]
    unary = weights[6:]
    exact = np.zeros((3, 5))
    has_chain_edge = [separator == " " for separator in re.findall(r"\s", text)]
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        score = (
            unary[range(5), labels].sum()
            + chain[labels[:-1], labels[1:]] @ has_chain_edge
            + skip[*labels[[0, 4]]]
        )
        exact[labels, range(5)] += np.exp(score)
    beliefs, _ = skip_chain._run_belief_propagation(
        skip_chain._TokenGraph([text]), [np.arange(5)], weights
    )
    assert beliefs == pytest.approx(exact / exact.sum(0), abs=tolerance)


def test_masking_handles_overlapping_spans_and_long_texts_and_preserves_non_pii(
    spark, tagger
):
    long_text = f"{'a' * 400_000} {'7' * 400_000}.1.1.1 {prose(2, 50_000)}"
    cases = {
        None: None,
        "": "",
        "?!": "?!",
        "😀 to jo@10.0.0.1.example.org now": "😀 to [EMAIL] now",
        "on 4111 1111 1111 1111, not 4111111111111112": "on [CARD], not 4111111111111112",
        "in password=9f3ab27c11de at +1 (555) 010-9999": "in password=[SECRET] at [PHONE]",
        f"{long_text} jo@example.org": f"{long_text} [EMAIL]",
    }
    masked = collect_sorted(
        pii.mask_personal_data(create_texts_df(spark, cases), tagger)
    )
    assert [row.text for row in masked] == list(cases.values())


def test_keeps_duplicate_rows_and_handles_column_name_collisions(spark, tagger):
    df = spark.createDataFrame(
        [(None, "a@b.c", 1, 2)] * 2, "doc_id long, text string, spans int, masked int"
    )
    assert (
        list(map(tuple, pii.mask_personal_data(df, tagger).collect()))
        == [(None, "[EMAIL]", 1, 2)] * 2
    )
    assert [row.spans for row in pii.find_personal_data(df, tagger).collect()] == [
        [("email", 0, 5)]
    ] * 2


def test_empty_input_fits_a_usable_tagger_and_returns_no_rows(spark):
    empty_df = create_texts_df(spark, [])
    assert (
        pii.find_personal_data(
            empty_df, pii.fit_pii_tagger(empty_df, sample_size=100)
        ).count()
        == 0
    )
