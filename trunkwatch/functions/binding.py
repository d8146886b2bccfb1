"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row."""
    return transform(array(value), lambda x: func(x))[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression is not re-evaluated by downstream filters.

    Predicate pushdown moves a filter on a ``withColumn`` result below the projection and inlines the
    expression, which would parse every message twice. Filters on a generator's output are not pushed
    down, while filters on other columns still reach the scan.
    """
    return df.select("*", explode_outer(array(value)).alias(name))
