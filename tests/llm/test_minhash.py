import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import (
    edit_words,
    collect_sorted,
    get_component_labels,
    prose,
    create_texts_df,
)
from trunkwatch.llm import minhash, queries
from trunkwatch.llm.frames import fingerprint
from trunkwatch.llm.shingle_weights import IDF_UNIT, build_shared_shingle_vectors


def compute_tfidf_weights(texts):
    """Return the TF-IDF weights of each distinct text and an inverted index from shingle to texts."""
    counts, postings = {}, defaultdict(list)
    for text in set(texts):
        words = re.findall(r"[^\W_]+", text.casefold())
        counts[text] = Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )
        for shingle in counts[text]:
            postings[shingle].append(text)
    idf = {
        shingle: round(IDF_UNIT * (2 - math.log(len(docs), len(counts))))
        for shingle, docs in postings.items()
    }
    return {
        text: Counter({key: n * idf[key] for key, n in tf.items()})
        for text, tf in counts.items()
    }, postings


def brute_force_classes(texts):
    weights, postings = compute_tfidf_weights(texts)
    text_index = {text: i for i, text in enumerate(texts)}
    candidate_pairs = {
        pair for docs in postings.values() for pair in itertools.combinations(docs, 2)
    }
    totals = {text: vector.total() for text, vector in weights.items()}

    def is_near_duplicate(a, b):
        if min(totals[a], totals[b]) < 0.8 * max(totals[a], totals[b]):
            return False
        intersection = sum(
            min(weights[a][key], weights[b][key])
            for key in weights[a].keys() & weights[b].keys()
        )
        return intersection / (totals[a] + totals[b] - intersection) >= 0.8

    pairs = [
        (text_index[a], text_index[b])
        for a, b in candidate_pairs
        if is_near_duplicate(a, b)
    ]
    return get_component_labels(
        len(texts), pairs + [(i, text_index[text]) for i, text in enumerate(texts)]
    )


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    elements = np.arange(600, dtype=np.uint64)
    left = rng.gamma(1, size=600)
    right = left * rng.choice([0.3, 1, 2], 600)
    signature = minhash.compute_weighted_minhash(elements[:500], left[:500], 6000)
    collision_rate = (
        signature
        == minhash.compute_weighted_minhash(elements[:49:-1], right[:49:-1], 6000)
    ).mean()
    left[500:], right[:50] = 0, 0
    assert collision_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.02
    )


def test_weights_use_exact_counts_across_partitions(spark):
    texts = [
        f"{prose(seed % 7, 30)} {prose(seed, seed)} {'la ' * (seed % 9)}"
        for seed in range(7, 60)
    ]
    df = create_texts_df(spark, texts).withColumn("node", fingerprint(col("text")))
    vectors = build_shared_shingle_vectors(
        df, len(texts), 2**42, width=5, min_share=0.5, sketch=lambda part: part["tf"]
    )
    weights, postings = compute_tfidf_weights(texts)
    shared = {
        text: sum(vec[key] for key in vec if len(postings[key]) > 1)
        for text, vec in weights.items()
    }
    expected = {
        text: (shared[text], vec.total())
        for text, vec in weights.items()
        if shared[text] >= vec.total() / 2
    }
    assert 0 < len(expected) < len(texts)
    assert {
        row.text: (row.shared, row.total) for row in vectors.join(df, "node").collect()
    } == expected


@pytest.mark.usefixtures("without_broadcasts")
def test_clusters_near_threshold_match_brute_force_with_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash, "_BLOCK_TEXTS", 16)
    rng, variants = random.Random(0), [prose(0, 150)]
    for i in range(150):
        variants.append(
            edit_words(
                rng.choice(variants),
                *rng.sample(range(150), rng.randint(1, 4)),
                mark=f"x{i}",
            )
        )
    long_text = prose(1, 60_000)
    boilerplate = prose(2, 60)
    texts = [
        *variants,
        *[variants[7]] * 100,
        long_text,
        edit_words(long_text, 5, 59_000),
        long_text[:150_000] + " " + prose(3, 40_000),
    ]
    texts += [f"{boilerplate} {prose(seed, 40)}" for seed in range(10, 40)] + [
        "ha " * n for n in (50, 55, 100)
    ]
    rng.shuffle(texts)
    cluster_ids = brute_force_classes(texts)
    expected = [
        (i, min_id, cluster_ids.count(min_id), i == min_id)
        for i, min_id in enumerate(cluster_ids)
    ]
    assert 60 < len(set(cluster_ids)) < 150
    assert (
        list(
            map(
                tuple,
                collect_sorted(
                    minhash.find_near_duplicate_clusters(create_texts_df(spark, texts))
                ),
            )
        )
        == expected
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    documents = collect_sorted(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    expected = [
        documents[min_index].doc_id
        for min_index in brute_force_classes([row.text for row in documents])
    ]
    assert [
        row.class_id
        for row in collect_sorted(queries.document_duplicates(spark, sample_dir))
    ] == expected


@pytest.mark.parametrize("setup", ["spark", "without_broadcasts"])
def test_deduplication_keeps_one_intact_row_per_cluster_for_edge_cases(
    spark, request, setup
):
    request.getfixturevalue(setup)
    retained = [
        (1, None),
        (3, "?!"),
        (4, "..."),
        (5, "Zwei Straßen"),
        (7, prose(1)),
        (7, prose(2)),
        (None, prose(3)),
    ]
    duplicates = [
        (2, ""),
        (6, "ZWEI, STRASSEN"),
        (7, prose(1)),
        (8, edit_words(prose(1), 0)),
        (None, prose(2)),
    ]
    schema = "doc_id long, text string, node int, row int"
    df = spark.createDataFrame(
        [(*row, 0, 1) for row in [*duplicates, *retained, retained[-1]]], schema
    )
    assert Counter(map(tuple, minhash.drop_near_duplicates(df).collect())) == Counter(
        (*row, 0, 1) for row in retained
    )


def test_empty_input_returns_no_rows(spark):
    assert minhash.find_near_duplicate_clusters(create_texts_df(spark, [])).count() == 0
