"""Models that are trained or applied on the cluster."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_held_out(id_column: str) -> Column:
    """Return whether a labelled row belongs to the 20% holdout set used for model evaluation."""
    return col(id_column) % 5 == 0
