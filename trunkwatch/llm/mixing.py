"""Mixing sources to target weights by Poisson replication, with built-in functions only."""

from collections.abc import Callable, Mapping
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from trunkwatch.operators.hot_keys import SkewSafeLookup, collection_literal
from trunkwatch.operators.materialize import materialize_with_metrics
from trunkwatch.session import get_parallelism

# A source's weight, from its name and its size. Weights need not sum to one.
WeightFunction = Callable[[Column, Column], Column]

# Counts further than this many deviations from the mean are less likely than a double can express beside 1.
_POISSON_TAIL_STDDEVS = 10


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Weights by source name, with ``None`` for rows that have no source. Sources not named get 0."""
    if not all(isfinite(weight) and weight >= 0 for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    named = {name: weight for name, weight in weights.items() if name is not None}

    def weigh(source: Column, _size: Column) -> Column:
        listed = try_element_at(collection_literal(named, "map<string,double>"), source)
        return when(source.isNull(), float(weights.get(None, 0))).otherwise(
            coalesce(listed, lit(0.0))
        )

    return weigh


def temperature_weights(temperature: float) -> WeightFunction:
    """Weights of size ** (1 / temperature): 1 keeps the shares as they are, and higher ones even them out."""
    return lambda _source, size: F.pow(size, 1 / temperature)


def _hash_to_uniform(*values: Column) -> Column:
    """A number in [0, 1) that the values determine."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def _build_poisson_table(rate: Column) -> dict[str, Column]:
    """The ``least`` plausible count, and the unnormalised ``cumulative`` probabilities from there on.

    Starting from 1 at ``least`` avoids exp(-rate), which is 0 as a double for rates above 745.
    """
    reach = _POISSON_TAIL_STDDEVS * (sqrt(rate) + 1)
    least = greatest(floor(rate - reach), lit(0))

    def extend(so_far: Column, count: Column) -> Column:
        term = so_far["term"] * rate / count
        sums = array_append(so_far["sums"], element_at(so_far["sums"], -1) + term)
        return struct(term.alias("term"), sums.alias("sums"))

    first = struct(lit(1.0), array(lit(1.0))).cast(
        "struct<term:double,sums:array<double>>"
    )
    return {
        "least": least,
        "cumulative": aggregate(
            sequence(least + 1, ceil(rate + reach)), first, extend
        ).sums,
    }


def mix_sources(
    rows: DataFrame,
    weighting: WeightFunction,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    source: str = "source",
    identity: tuple[str, ...] = ("doc_id", "text"),
) -> DataFrame:
    """Repeat and omit rows so that each source's expected share is its weight, and shuffle them globally.

    A row counts with its ``size`` (default 1; null or negative: 0), and the expected total is ``epochs``
    times the input's. A source's repetition rate is its target size over its present size. Each row's
    number of copies is the inverse Poisson distribution of that rate at a hash of the seed and the
    ``identity`` columns, so retried tasks and other partitionings give the same rows.

    The result has all columns, ``copy`` (from 0) and ``shuffle_key`` in [0, 1), by which it is ordered
    across its partitions; existing columns of those names are replaced. Rows without a source form one
    source. Rows of equal identity, nulls included, get equally many copies, which lie side by side. A
    source of size or weight 0 gets no rows and the others share its weight; an empty input gives none.
    """
    # A struct is never null and compares null fields as equal, so rows without a source join like any other.
    packed = rows.select(
        struct(col(source).cast("string").alias("name")).alias("source"),
        greatest((lit(1) if size is None else size).cast("long"), lit(0)).alias("size"),
        xxhash64(lit(seed), *identity).alias("seed"),
        struct("*").alias("row"),
    )
    sizes = (
        packed.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > 0)
    )
    weighted = sizes.withColumn("weight", weighting(col("source.name"), col("size")))
    sources, total = materialize_with_metrics(
        weighted, size=F.sum("size"), weight=F.sum("weight")
    )
    rate = (
        col("weight") / col("size") * (epochs * total["size"] / (total["weight"] or 1))
    )
    tables = (
        sources.filter(col("weight") > 0)
        .withColumns(_build_poisson_table(rate))
        .drop("size", "weight")
    )

    draw = _hash_to_uniform(col("seed")) * element_at("cumulative", -1)
    copies = col("least") + F.size(
        F.filter("cumulative", lambda reached: reached <= draw)
    )
    partitions = get_parallelism(rows.sparkSession)
    shuffled = (
        SkewSafeLookup(tables, ["source"])
        .join(packed, spread_by="seed")
        .select(
            "row",
            "seed",
            explode(when(copies > 0, sequence(lit(0), copies - 1))).alias("copy"),
        )
        .select(
            "row",
            "copy",
            _hash_to_uniform(col("seed"), col("copy")).alias("shuffle_key"),
        )
        # The keys are uniform, so even ranges need no sampling pass over the texts.
        .repartitionById(partitions, floor(col("shuffle_key") * partitions).cast("int"))
        .sortWithinPartitions("shuffle_key")
    )
    row = (
        col("row")
        .withField("copy", col("copy"))
        .withField("shuffle_key", col("shuffle_key"))
    )
    return shuffled.select(row.alias("row")).select("row.*")
