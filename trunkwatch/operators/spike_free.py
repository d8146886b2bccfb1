"""Spike detection with a baseline that excludes previously flagged windows.

Each result affects later baselines, which a window frame cannot express. Spark counts, partitions
and sorts the windows; each task then scans them in a single pass, keeping one baseline in memory.
"""

from collections import deque
from collections.abc import Iterator
from fractions import Fraction
from math import sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from trunkwatch.operators.spikes import DEFAULT_RULE, SpikeRule
from trunkwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ALERT_SCHEMA = "country_prefix string, end bigint, calls bigint, average double, deviation double, streak bigint"


def _detect_spikes_in_partition(
    batches: Iterator[pd.DataFrame],
    baseline_size: int,
    sigmas_squared: Fraction,
    min_count: int,
) -> Iterator[pd.DataFrame]:
    current_prefix, baseline, streak = None, deque(maxlen=baseline_size), 0
    for batch in batches:
        spikes = []
        for prefix, window_end, calls in zip(
            *(batch[name].tolist() for name in batch.columns), strict=True
        ):
            if prefix != current_prefix:
                current_prefix, baseline = prefix, deque(maxlen=baseline_size)
            if calls > min_count and len(baseline) == baseline_size:
                total = sum(baseline)
                excess = baseline_size * calls - total
                scaled_variance = (
                    baseline_size * sum(count * count for count in baseline)
                    - total * total
                )
                if excess > 0 and excess * excess > sigmas_squared * scaled_variance:
                    streak += 1
                    spikes.append(
                        (
                            prefix,
                            window_end,
                            calls,
                            total / baseline_size,
                            sqrt(scaled_variance) / baseline_size,
                            streak,
                        )
                    )
                    continue
            streak = 0
            baseline.append(calls)
        if spikes:
            yield pd.DataFrame(spikes)


def find_spikes(counts_df: DataFrame, rule: SpikeRule = DEFAULT_RULE) -> DataFrame:
    """Return windows that spike relative to the latest unflagged windows. ``streak`` counts consecutive spikes."""
    rule_args = rule.history, rule.sigmas_squared, rule.min_count
    spikes_df = (
        counts_df.select(
            "country_prefix", unix_micros(rule.window_end()).alias("end"), "calls"
        )
        .repartition("country_prefix")
        .sortWithinPartitions("country_prefix", "end")
        .mapInPandas(
            lambda batches: _detect_spikes_in_partition(batches, *rule_args),
            _ALERT_SCHEMA,
        )
    )
    return spikes_df.select(
        "country_prefix",
        timestamp_micros("end").alias("window_end"),
        "calls",
        col("average").alias("rolling_average"),
        (col("average") + col("deviation") * rule.sigmas).alias("upper_bound"),
        "streak",
    )
