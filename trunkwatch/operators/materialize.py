"""Materialize or cache reused intermediate results, and collect metrics in the same pass."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if, lit

from trunkwatch.sources.files import create_scratch_folder

# Compression is not worth its cost for data that is cached for only two or three passes.
SHORT_LIVED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back, so the result survives executor loss.

    Unlike ``checkpoint()``, a written table has accurate size statistics, so estimation errors do not
    compound when a loop joins its own results.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the DataFrame and compute aggregate metrics in the same pass. Metrics are 0 for empty input."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, {name: value or 0 for name, value in observation.get.items()}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def observe_counts(
    rows: DataFrame, **conditions: Column | bool
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation that counts the rows matching each condition in the next action."""
    counts = Observation()
    return (
        rows.observe(
            counts,
            *(count_if(lit(cond)).alias(name) for name, cond in conditions.items()),
        ),
        counts,
    )
