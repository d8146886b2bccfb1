import math

import numpy as np
import pytest

from tests.llm.samples import collect_sorted, get_component_labels
from trunkwatch.llm import queries
from trunkwatch.llm.embedding_dedup import find_near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(noise - vectors * (noise * vectors).sum(1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_links(vectors):
    return (normalize(vectors) @ normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def deduplicate(spark, vectors, **options):
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    return collect_sorted(find_near_duplicate_vectors(df, **options), "vec_id")


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = normalize(rng.normal(size=(2000, 64)))
    above = random_vectors_at_cosine(originals[:1500], 0.9501, rng)
    below = random_vectors_at_cosine(originals[1500:], 0.9499, rng)
    vectors = np.vstack([originals, above, below])
    actual = np.array([row.n_links for row in deduplicate(spark, vectors)])
    expected = brute_force_links(vectors).sum(1)
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum() > 0


@pytest.mark.usefixtures("without_broadcasts")
def test_large_clusters_and_chains_split_into_blocks_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.normal(size=(300, 32)))
    chain = [base_vectors[:1]]
    for _ in range(12):
        chain.append(random_vectors_at_cosine(chain[-1], 0.96, rng))
    cluster = np.vstack(
        [
            random_vectors_at_cosine(base_vectors[[1] * 100], cosine, rng)
            for cosine in (0.999, 0.9875, 0.976, 0.96)
        ]
    )
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, *chain, cluster, cluster[:20], 3 * base_vectors[[2] * 100]]
        )
    )
    links = brute_force_links(vectors)
    labels = get_component_labels(len(vectors), zip(*np.nonzero(links), strict=True))
    expected = [
        (vec_id, links[vec_id].sum(), label, vec_id == label)
        for vec_id, label in enumerate(labels)
    ]
    assert list(map(tuple, deduplicate(spark, vectors, block_size=64))) == expected


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    cases = [
        (vec_id, vector, (0, vec_id, True))
        for vec_id, vector in enumerate(invalid_vectors)
    ] + [
        (20, [1e300, 0.0], (3, 20, True)),
        (20, [1e300, 0.0], (3, 20, True)),
        (21, [1e-300, 0.0], (3, 20, False)),
        (22, [1.0, 0.0, 0.0], (0, 22, True)),
        (None, [1.0, 0.01], (3, 20, False)),
    ]
    df = spark.createDataFrame(
        [(*case[:2], "clash") for case in cases], f"{SCHEMA}, node string"
    )
    assert [
        row[1:] for row in collect_sorted(find_near_duplicate_vectors(df), "vec_id")
    ] == [case[2] for case in cases]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    embedding_rows = collect_sorted(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet"), "vec_id"
    )
    link_counts = brute_force_links(
        np.array([row.embedding for row in embedding_rows])
    ).sum(1)
    rows = collect_sorted(queries.embedding_duplicates(spark, sample_dir), "vec_id")
    assert [row.n_links for row in rows] == link_counts.tolist()
