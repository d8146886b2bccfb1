"""Hot key detection and skew-safe joins for keys with too many rows for a single task."""

from collections import defaultdict
from collections.abc import Sequence
from json import dumps

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    from_json,
    lit,
    min_by,
    octet_length,
    pmod,
    rand,
    sequence,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from trunkwatch.operators.materialize import materialize
from trunkwatch.session import get_parallelism

BROADCAST_LIMIT_SETTING = "trunkwatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_SLICES_PER_TASK = 8
_MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 16

SplitPoints = dict[int, list[tuple[int, ...]]]


def key_hash(keys: Sequence[str]) -> Column:
    """Hash any number of key columns to a single value. With no keys, all rows get the same hash."""
    return xxhash64(lit(0), *keys)


def collection_literal(value: object, data_type: str) -> Column:
    """Build an array or map literal, passed to Spark as one JSON string instead of element by element."""
    return from_json(lit(dumps(value)), data_type)


def find_split_points(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()
) -> SplitPoints:
    """Map each hot key's hash to the ascending ``order`` values that split its rows into evenly sized slices.

    Split points come from a fixed-size uniform sample of at most 131,072 rows of a few integers each.
    They only affect load balancing: any split points would give the same results.
    """
    num_slices = min(_SLICES_PER_TASK * get_parallelism(rows.sparkSession), _MAX_SLICES)
    sort_cols = {
        f"value_{index}": value for index, value in enumerate([key_hash(keys), *order])
    }
    sample = (
        rows.select(
            *(value.alias(name) for name, value in sort_cols.items()),
            rand(0).alias("draw"),
        )
        .groupBy(floor(col("draw") * num_slices * _SAMPLES_PER_SLICE))
        .agg(*(min_by(name, "draw").alias(name) for name in sort_cols))
        .select(*sort_cols)
    )
    samples_by_key = defaultdict(list)
    for key, *values in sorted(sample.collect()):
        samples_by_key[key].append(tuple(values))
    step = _SAMPLES_PER_SLICE
    return {
        key: samples[step::step]
        for key, samples in samples_by_key.items()
        if len(samples) > step
    }


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the size of a row in a broadcast hash table, in bytes."""
    size = lit(32 + 8 * len(rows.columns))
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += coalesce(octet_length(field.name), lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size += coalesce(octet_length(to_json(field.name)), lit(0))
    return size


class SkewSafeLookup:
    """A lookup table with few rows per key that can be joined to an arbitrarily skewed DataFrame.

    The table is materialized once and its size is estimated. A small table is broadcast, so the other side
    is not shuffled. Otherwise each hot key is salted into a number of buckets proportional to its share of rows.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        observation = Observation()
        self.table = materialize(
            table.observe(
                observation,
                count("*").alias("rows"),
                F.sum(_estimate_row_bytes(table)).alias("bytes"),
            )
        )
        broadcast_limit = int(
            table.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        self.row_count: int = observation.get["rows"]
        self.is_small: bool = (observation.get["bytes"] or 0) <= broadcast_limit
        self._keys = list(keys)

    def join(self, rows: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Join the table to ``rows`` (inner, left, semi or anti).

        The salt is derived from the ``spread_by`` column, so its values must vary within a key.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), self._keys, how)
        salt_counts = {
            str(key): len(points) + 1
            for key, points in find_split_points(rows, self._keys).items()
        }
        key = key_hash(self._keys)
        hot_salt_count = collection_literal(salt_counts, "map<string,int>")[
            key.cast("string")
        ]
        salt_count = when(
            key.isin([int(hot_key) for hot_key in salt_counts]), hot_salt_count
        ).otherwise(1)
        salted = rows.withColumn("_salt", pmod(F.hash(spread_by), salt_count))
        replicated = self.table.withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        return salted.join(replicated.hint("merge"), [*self._keys, "_salt"], how).drop(
            "_salt"
        )
