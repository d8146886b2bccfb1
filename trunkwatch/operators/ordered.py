"""Skew-safe running totals and look-backs per key, with hot keys split across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    lit,
    struct,
    when,
)

from trunkwatch.operators.hot_keys import (
    SplitPoints,
    collection_literal,
    find_split_points,
    key_hash,
)

SLICE_COLUMN = "_slice"
MIN_ID_SENTINEL = -(2**63)


def _with_slice(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    split_points: SplitPoints,
) -> DataFrame:
    """Add a slice ID: the number of split points at or before the row, by binary search. Non-hot keys get 0."""
    field_names = [f"value_{index}" for index in range(len(order) + 1)]
    boundaries = sorted(
        (hashed_key, *point)
        for hashed_key, key_points in split_points.items()
        for point in key_points
    )
    boundary_schema = ",".join(f"{name}:bigint" for name in field_names)
    boundary_array = collection_literal(
        [dict(zip(field_names, point, strict=True)) for point in boundaries],
        f"array<struct<{boundary_schema}>>",
    )
    hashed_key = key_hash(keys)
    sort_key = struct(
        *(
            value.cast("long").alias(name)
            for name, value in zip(field_names, [hashed_key, *order], strict=True)
        )
    )
    sliced_df = rows.withColumns(
        {
            "_point": when(hashed_key.isin(list(split_points)), sort_key),
            SLICE_COLUMN: lit(0),
        }
    )
    slice_id = col(SLICE_COLUMN)
    for power in reversed(range(len(boundaries).bit_length())):
        candidate_id = slice_id + 2**power
        is_at_or_after_boundary = get(boundary_array, candidate_id - 1) <= col("_point")
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN,
            when(is_at_or_after_boundary, candidate_id).otherwise(slice_id),
        )
    return sliced_df.drop("_point")


class OrderedRows:
    """Rows partitioned by ``keys`` and sorted by ``order``, with hot keys range-partitioned into slices.

    Window functions run within each slice, and results from preceding slices are merged in from one
    summary row per slice. Keys must not be null, and the ``order`` columns must be integers that uniquely
    identify a row within its key. The input is scanned up to three times, so materialize it if it is expensive.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
    ) -> None:
        split_points = find_split_points(rows, keys, order)
        self._keys = list(keys)
        self._hot_keys = list(split_points)
        self.rows = _with_slice(rows, keys, order, split_points)
        self.within_slice = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)

    def is_sliced(self) -> Column:
        """Return whether a row's key is split across multiple slices."""
        return key_hash(self._keys).isin(self._hot_keys)

    def with_running_sums(self, **values: Column) -> DataFrame:
        """Add the running sum of each value per key, including the current row."""
        return self._accumulate(
            values,
            F.sum,
            Window.currentRow,
            lambda slice_sum, prior_sum: slice_sum + coalesce(prior_sum, lit(0)),
        )

    def with_max_before(self, **values: Column) -> DataFrame:
        """Add the maximum of each value over the key's preceding rows, or null for its first row.

        Pass a struct that starts with the order columns to get the previous row, as with ``lag``.
        """
        return self._accumulate(values, F.max, -1, greatest)

    def _accumulate(
        self,
        values: dict[str, Column],
        aggregate: Callable[[Column | str], Column],
        frame_end: int,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        frame = self.within_slice.rowsBetween(Window.unboundedPreceding, frame_end)
        result_df = self.rows.withColumns(
            {name: aggregate(value).over(frame) for name, value in values.items()}
        )
        if not self._hot_keys:
            return result_df.drop(SLICE_COLUMN)
        preceding_slices = Window.partitionBy(
            key_hash(self._keys), *self._keys
        ).orderBy(SLICE_COLUMN)
        preceding_slices = preceding_slices.rowsBetween(Window.unboundedPreceding, -1)
        carry_cols = {name: f"_{name}_carried" for name in values}
        summaries_df = (
            self.rows.filter(self.is_sliced())
            .groupBy(*self._keys, SLICE_COLUMN)
            .agg(
                *(
                    aggregate(value).alias(carry_cols[name])
                    for name, value in values.items()
                )
            )
            .withColumns(
                {
                    name: aggregate(name).over(preceding_slices)
                    for name in carry_cols.values()
                }
            )
        )
        # Safe to broadcast: one row per slice, and find_split_points caps the slice count regardless of input size.
        return (
            result_df.join(broadcast(summaries_df), [*self._keys, SLICE_COLUMN], "left")
            .withColumns(
                {name: combine(col(name), col(carry_cols[name])) for name in values}
            )
            .drop(SLICE_COLUMN, *carry_cols.values())
        )
