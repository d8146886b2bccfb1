import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from trunkwatch.llm import queries
from trunkwatch.llm.mixing import fixed_weights, mix_sources, temperature_weights

SCHEMA = "doc_id long, text string, source string"


def corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(
        [(doc_id, "text", source) for doc_id, source in enumerate(sources)], SCHEMA
    )


def test_sources_match_target_weights_at_low_and_very_high_sampling_rates(spark):
    df = corpus(spark, {"large": 9000, None: 896, "tiny": 4, "unnamed": 100})
    mixed = mix_sources(
        df, fixed_weights({"large": 1, None: 1, "tiny": 2, "absent": 5}), epochs=2
    )
    expected = {"large": 5000, None: 5000, "tiny": 10_000}
    assert dict(mixed.groupBy("source").count().collect()) == pytest.approx(
        expected, rel=0.05
    )


def test_copy_counts_follow_poisson_distribution(spark):
    mixed = mix_sources(
        corpus(spark, {"only": 20_000}), temperature_weights(1), epochs=1.5
    ).collect()
    copies = Counter(row.doc_id for row in mixed)
    histogram = Counter(copies[doc_id] for doc_id in range(20_000))
    poisson_pmf = [
        math.exp(-1.5) * 1.5**count / math.factorial(count) for count in range(7)
    ]
    assert [histogram[count] / 20_000 for count in range(7)] == pytest.approx(
        poisson_pmf, abs=0.01
    )
    assert {(row.doc_id, row.copy) for row in mixed} == {
        (key, n) for key in copies for n in range(copies[key])
    }


def test_shuffle_order_is_global_and_depends_only_on_seed(spark, request):
    df = corpus(spark, {"a": 300, "b": 30})
    weighting = temperature_weights(2)
    mixed = mix_sources(df, weighting).collect()
    assert (
        mixed
        == sorted(mixed, key=lambda row: row.shuffle_key)
        != mix_sources(df, weighting, seed=1).collect()
    )
    request.getfixturevalue("without_broadcasts")
    assert mix_sources(df.repartition(3), weighting).collect() == mixed


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    edge_cases = [
        (None, None, None, "old", 1),
        (None, None, None, "old", 1),
        (1, "x" * 10**6, "", "old", 2),
    ]
    df = spark.createDataFrame(
        [*edge_cases, (2, "", "no size", "old", None)],
        f"{SCHEMA}, copy string, size int",
    )
    mixed = mix_sources(df, temperature_weights(1), epochs=9, size=col("size"))
    assert mixed.columns == [*df.columns, "shuffle_key"]
    assert {
        (row.source, row["count"])
        for row in mixed.groupBy("source", "copy").count().collect()
    } == {
        (None, 2),
        ("", 1),
    }


def test_empty_input_or_weights_return_no_rows_and_negative_weights_raise(spark):
    assert mix_sources(corpus(spark, {}), temperature_weights(2)).count() == 0
    assert mix_sources(corpus(spark, {"a": 5}), fixed_weights({})).count() == 0
    with pytest.raises(ValueError, match="negative"):
        fixed_weights({"a": -1})


def test_balancing_preserves_sample_size_and_uses_no_python_udfs(
    spark, sample_dir, capsys
):
    mixed = queries.balanced_documents(spark, sample_dir)
    assert mixed.count() == pytest.approx(
        spark.read.parquet(f"{sample_dir}/documents.parquet").count(), rel=0.1
    )
    mixed.explain()
    plan = capsys.readouterr().out
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))
