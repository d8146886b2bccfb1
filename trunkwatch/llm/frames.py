"""DataFrame utilities shared by the corpus operators."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trunkwatch.llm.arrays import slice_by_size
from trunkwatch.operators.hot_keys import collection_literal, key_hash

_TALLY_ROWS = 500_000
_LEVELS_PER_DOUBLING = 8


def sanitize_text(column: str) -> Column:
    """Cast the column to string, replacing invalid UTF-8 bytes and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash (truncated SHA-256) of a string or binary value."""
    return unhex(substring(sha2(value, 256), 1, 32))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def _get_value_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_get_value_sizes, values.flatten()))
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return lengths.fill_null(0).to_numpy().astype(np.int64) + 1


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``size`` bytes or list elements in ``column``, or a single row."""
    for batch in batches:
        for row_slice in slice_by_size(_get_value_sizes(batch[column]), size):
            yield batch[row_slice]


def add_computed_columns(
    rows: DataFrame,
    value: Column,
    compute_fn: Callable[[pa.Array], Sequence],
    schema: str,
    slice_size: int = 2**18,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to slices of ``value`` in an Arrow UDF.

    Only ``value`` is serialized to Python. Each slice has at most ``slice_size`` bytes or list elements unless
    it is a single row, so memory usage scales with the largest value rather than the batch size.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(_get_value_sizes(batch), slice_size):
                columns = zip(compute_fn(batch[row_slice]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in columns],
                    fields=fields,
                )

    # Mark the UDF nondeterministic, or Spark evaluates it once for a filter on its result and again for the projection.
    compute_udf = arrow_udf(compute_batches, result_type).asNondeterministic()
    temp_col = unique_column_name(rows, "annotation")
    new_columns = {field.name: col(temp_col)[field.name] for field in fields}
    return (
        rows.withColumn(temp_col, compute_udf(value))
        .withColumns(new_columns)
        .drop(temp_col)
    )


def tally(tables: Iterable[pa.Table], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate ``count`` by key within a task, flushing the partial sums when the buffer grows too large."""

    def sum_counts(chunks: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(chunks)
            .group_by(keys, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.select([*keys, "count_sum"]).rename_columns([*keys, "count"])

    buffer: list[pa.Table] = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > 2 * _TALLY_ROWS:
            buffer = [sum_counts(buffer)]
            if len(buffer[0]) > _TALLY_ROWS:
                yield from buffer.pop().to_batches(2**16)
    if buffer:
        yield from sum_counts(buffer).to_batches(2**16)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the flattened words and the word count per text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    has_words = pc.not_equal(pc.list_element(tokens, 0), "")
    return (
        tokens.filter(has_words).flatten(),
        pc.if_else(has_words, tokens.value_lengths(), 0).to_numpy(),
    )


def count_by_label(
    texts: DataFrame,
    count: Callable[[pa.Array], tuple[Sequence, Sequence]],
    item_type: str,
) -> DataFrame:
    """Compute per-task partial counts by ``label`` and ``item`` from the ``label`` (non-null) and ``text`` columns.

    The ``count`` callback takes an array of texts and returns the distinct items and their frequencies.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for label in batch["label"].unique():
                for chunk in slice_batches(
                    [batch.filter(pc.equal(batch["label"], label))], "text", 2**21
                ):
                    items, counts = count(chunk["text"])
                    yield pa.table(
                        {
                            "label": pa.repeat(label, len(items)),
                            "item": items,
                            "count": counts,
                        }
                    )

    schema = f"label {texts.schema['label'].dataType.simpleString()}, item {item_type}, count long"
    return texts.select("label", "text").mapInArrow(
        lambda batches: tally(count_batches(batches), ["label", "item"]), schema
    )


def count_words_by_label(texts: DataFrame) -> DataFrame:
    """Compute partial word counts with :func:`count_by_label`, tokenizing with :func:`split_words`."""
    return count_by_label(
        texts, lambda chunk: split_words(chunk)[0].value_counts().flatten(), "string"
    )


def filter_most_frequent(
    counts_df: DataFrame, column: str, limit: int, per: Sequence[str] = ()
) -> DataFrame:
    """Keep at most ``limit`` rows with the highest counts, dividing the limit equally among the ``per`` groups.

    To avoid sorting the data, the cutoff comes from a log-scale histogram with at most 512 buckets per group.
    Rows with equal counts are kept or dropped together.
    """
    group_key = key_hash(per).cast("string")
    bucket = floor(log2(column) * _LEVELS_PER_DOUBLING)
    histograms = defaultdict(list)
    for key, bucket_id, size in counts_df.groupBy(group_key, bucket).count().collect():
        histograms[key].append((bucket_id, size))
    cutoffs = {}
    for key, histogram in histograms.items():
        bucket_ids, sizes = zip(*sorted(histogram, reverse=True), strict=True)
        cutoff_idx = np.searchsorted(
            np.cumsum(sizes), limit // len(histograms), "right"
        )
        cutoffs[key] = [*bucket_ids, -1][cutoff_idx]
    return counts_df.where(
        bucket > collection_literal(cutoffs, "map<string,long>")[group_key]
    )


def bounded_sample(
    rows: DataFrame, value: Column, size: int, by: Column | None = None
) -> pa.Array:
    """Sample at most ``size`` values, one from each hash bucket of ``by`` (which defaults to ``value``).

    The sample is independent of row order and partitioning, and duplicates count only once.
    """
    hashed_df = rows.select(
        value.alias("value"), xxhash64(value if by is None else by).alias("draw")
    )
    min_hashes_df = hashed_df.groupBy(pmod("draw", lit(size))).agg(
        F.min("draw").alias("draw")
    )
    sample_df = (
        hashed_df.join(broadcast(min_hashes_df), "draw", "semi")
        .groupBy("draw")
        .agg(F.min("value").alias("value"))
    )
    return sample_df.toArrow().sort_by("draw")["value"].combine_chunks()


def sample_passages(
    rows: DataFrame, text: str, count: int, max_chars: int
) -> list[str]:
    """Sample at most ``count`` substrings of up to ``max_chars`` characters from pseudo-random offsets."""
    full_text = sanitize_text(text)
    start = (
        pmod(
            xxhash64(lit(1), full_text), greatest(length(full_text) - max_chars, lit(1))
        )
        + 1
    )
    return bounded_sample(
        rows, substring(full_text, start.cast("int"), max_chars), count, by=full_text
    ).to_pylist()
