"""Top-N rows, most frequent value and percentiles per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, percentile_approx, row_number, struct, when

_PERCENTILES = (50, 95, 99)
_PERCENTILE_ACCURACY = 10_000


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    tiebreak_col: str,
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``count_col``, then ``tiebreak_col``, with their rank as ``position``.

    Spark also applies the limit before the shuffle, so no single task receives all of a large group.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(desc(count_col), tiebreak_col)
    return df.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= limit
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to the non-null value with the highest count. Ties go to the smallest value."""
    candidate = struct((-col(count_col)).alias("rank"), col(value_col).alias("value"))
    return F.min(when(col(value_col).isNotNull(), candidate))["value"]


def latency_percentiles(latency_ms: Column) -> list[Column]:
    """Return ``p50_ms``, ``p95_ms`` and ``p99_ms`` aggregates from one mergeable sketch, with at most 0.01% rank error."""
    estimates = percentile_approx(
        latency_ms, [percent / 100 for percent in _PERCENTILES], _PERCENTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percent}_ms")
        for index, percent in enumerate(_PERCENTILES)
    ]
