"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), computed from n-gram counts.

Each byte is decomposed into eight binary decisions, identified by their bit prefix. Each decision has a
context tree over the preceding bytes, where a node's weighted probability is the mean of its own
Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities. Both depend only
on counts, not data order, so the trees can be built with a ``groupBy``. Texts are then scored against the fixed trees.

A *gram* is ``depth + 1`` bytes packed into an integer: the predicted byte is the most significant and the
oldest is the least. Subtrees from depth 2 down are processed on executors, grouped by the two most recent
context bytes. Only the top two levels, which have at most 257 x 255 nodes, are collected to the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from trunkwatch.llm.arrays import get_string_buffers

MAX_DEPTH = 6

# Sentinel bytes that never occur in UTF-8: one pads the initial context, the other marks the end of the text.
_PADDING, _END = b"\xfe", b"\xff"
_SUBTREE_DEPTH = 2
_GRAMS_PER_GROUP = 500


def extract_byte_grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the gram for every byte and end-of-text marker, along with the gram count per text."""
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(
            _PADDING * depth, texts.cast(pa.binary()), _END, b""
        )
    )
    windows = np.ndarray(
        len(data) - depth,
        "<i8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=1,
    )
    return (windows & (256 ** (depth + 1) - 1))[data[depth:] != ord(_PADDING)], np.diff(
        offsets
    ) - depth


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values), float, len(unique_values))[
        inverse
    ]


def _get_parent_keys(keys: np.ndarray) -> np.ndarray:
    """Drop the oldest context byte from each node key. A key is the context followed by one decision byte."""
    return keys >> 16 << 8 | keys & 255


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return [
        unique_keys,
        *(np.bincount(inverse, column, len(unique_keys)) for column in columns),
    ]


class _TreeLevel:
    """The context-tree nodes at one depth, sorted by key. ``log_children`` is None for leaves."""

    def __init__(
        self,
        keys: np.ndarray,
        zero_counts: np.ndarray,
        one_counts: np.ndarray,
        log_children: np.ndarray | None = None,
    ) -> None:
        self._keys = keys
        self._zeros = zero_counts
        self._ones = one_counts
        log_kt = (
            _log_gamma(zero_counts + 0.5)
            + _log_gamma(one_counts + 0.5)
            - _log_gamma(zero_counts + one_counts + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            self._log_weighted = log_kt
            self._own_share = np.ones(len(keys))
        else:
            log_total = np.logaddexp(log_kt, log_children)
            self._log_weighted = log_total - math.log(2)
            self._own_share = np.exp(log_kt - log_total)

    def parent_sums(self) -> list[np.ndarray]:
        """Aggregate these nodes by parent key, giving their contribution to the parent level's constructor arguments."""
        return _sum_by_key(
            _get_parent_keys(self._keys), self._zeros, self._ones, self._log_weighted
        )

    def blend(
        self, keys: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability, mixing the node's KT estimate with that of its child on the context path."""
        node_indices = np.searchsorted(self._keys, keys)
        zero_counts = self._zeros[node_indices]
        one_counts = self._ones[node_indices]
        kt_weight = self._own_share[node_indices]
        return (
            kt_weight
            * (np.where(bits, one_counts, zero_counts) + 0.5)
            / (zero_counts + one_counts + 1)
            + (1 - kt_weight) * child_probs
        )


def _iter_bit_decisions(
    group: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_TreeLevel]]]:
    """Yield the grams' leaf keys, bit values and tree levels (leaves first) for each of the eight bit positions."""
    grams = group["item"].to_numpy()
    counts = group["train_count"].to_numpy()
    contexts = grams & (256**depth - 1)
    bytes_with_sentinel = grams >> 8 * depth | 256
    for bit_index in range(8):
        keys = contexts << 8 | bytes_with_sentinel >> bit_index + 1
        bits = bytes_with_sentinel >> bit_index & 1
        levels = [_TreeLevel(*_sum_by_key(keys, counts * (1 - bits), counts * bits))]
        for _ in range(depth - _SUBTREE_DEPTH):
            levels.append(_TreeLevel(*levels[-1].parent_sums()))
        yield keys, bits, levels


def add_code_lengths(grams_df: DataFrame, gram_count: int, depth: int) -> DataFrame:
    """Add code lengths as ``bits`` to materialized rows of ``item`` (a unique gram), ``count`` and ``train_count``."""
    recent_bytes = shiftright("item", 8 * (depth - _SUBTREE_DEPTH)).bitwiseAND(
        256**_SUBTREE_DEPTH - 1
    )
    group_id = pmod(xxhash64(recent_bytes), lit(gram_count // _GRAMS_PER_GROUP + 1))
    subtree_groups = grams_df.withColumn("group", group_id).groupBy("group")
    sum_cols = ["zeros", "ones", "log_children"]

    def aggregate_subtrees(group: pa.Table) -> pa.Table:
        partial_sums = (
            levels[-1].parent_sums()
            for _, _, levels in _iter_bit_decisions(group, depth)
        )
        return pa.concat_tables(
            pa.table(columns, ["key", *sum_cols]) for columns in partial_sums
        )

    partial_sums_df = subtree_groups.applyInArrow(
        aggregate_subtrees, "key long, zeros double, ones double, log_children double"
    )
    first_level = _TreeLevel(
        *(
            column.to_numpy()
            for column in partial_sums_df.groupBy("key")
            .sum(*sum_cols)
            .toArrow()
            .sort_by("key")
        )
    )
    top_levels = [first_level, _TreeLevel(*first_level.parent_sums())]

    def compute_code_lengths(group: pa.Table) -> pa.Table:
        code_lengths = np.zeros(len(group))
        for keys, bits, levels in _iter_bit_decisions(group, depth):
            probabilities = 0.5
            for level in levels + top_levels:
                probabilities = level.blend(keys, bits, probabilities)
                keys = _get_parent_keys(keys)
            code_lengths -= np.log2(probabilities)
        return group.select(["item", "count", "train_count"]).append_column(
            "bits", pa.array(code_lengths)
        )

    return subtree_groups.applyInArrow(
        compute_code_lengths, "item long, count long, train_count long, bits double"
    )
