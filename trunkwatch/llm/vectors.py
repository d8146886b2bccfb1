"""Column expressions for embeddings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and all components are finite.

    Spark orders NaN above infinity, so the comparison also rejects NaN.
    """
    return coalesce(
        forall(vector, lambda component: F.abs(component) < float("inf")), lit(False)
    )


def quantise(vector: Column, scale: float) -> Column:
    """Quantise each component x to floor(scale * x), returned as a double to avoid integer overflow."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**52, floor(scaled).cast("double")).otherwise(
            scaled
        )

    return transform(vector, quantise_component)
