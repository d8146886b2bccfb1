"""Spike detection on windowed counts against a rolling baseline.

The input has one row per key and window, so the work per key depends on the time range rather than
on traffic volume. Threshold checks use integer arithmetic, because a count often equals its bound
exactly (any spike after nine equal windows does) and rounding would turn such ties into alerts.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import lcm

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lag,
    lit,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from trunkwatch.functions import alerts, clock
from trunkwatch.operators.call_records import WINDOW_SECONDS

SNAPSHOT_SCHEMA = "country_prefix string, history array<bigint>, last_window_end timestamp, total bigint, sum_of_squares bigint"

_WIDE_INTEGER_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class SpikeRule:
    """Alert on counts above ``min_count`` and over ``sigmas`` standard deviations above the ``history``-window mean."""

    window_seconds: int = WINDOW_SECONDS
    history: int = 12
    sigmas: float = 3
    min_count: int = 10

    def __post_init__(self) -> None:
        if self.window_seconds < 1 or self.history < 1 or self.sigmas < 0:
            raise ValueError(
                "window_seconds and history must be positive, and sigmas must not be negative"
            )

    @property
    def sigmas_squared(self) -> Fraction:
        """The exact square of the decimal value of ``sigmas``, without floating-point error."""
        return Fraction(str(self.sigmas)) ** 2

    def window_end(self) -> Column:
        """Return the end of the window that begins at ``window_start``."""
        return clock.add_seconds("window_start", self.window_seconds)

    def is_beyond_sigmas(
        self, excess: Column, variance: Column, variance_divisor: Column | int = 1
    ) -> Column:
        """Evaluate ``excess > sigmas * sqrt(variance / variance_divisor)`` without taking a square root."""
        squared = self.sigmas_squared
        return (excess > 0) & (
            excess * excess * variance_divisor * squared.denominator
            > variance * squared.numerator
        )


DEFAULT_RULE = SpikeRule()


def _time_ordered_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("window_start")


def with_baseline(
    df: DataFrame, value: Column, frame: WindowSpec, size: int | None = None
) -> DataFrame:
    """Add baseline statistics over the frame: ``_size``, ``_total`` and ``_spread`` (variance times size squared)."""
    decimal_value = value.cast(_WIDE_INTEGER_TYPE)
    sums_df = df.withColumns(
        {
            "_size": F.count("*").over(frame) if size is None else lit(size),
            "_total": F.sum(value).over(frame).cast(_WIDE_INTEGER_TYPE),
            "_squares": F.sum(decimal_value * decimal_value).over(frame),
        }
    )
    return sums_df.withColumn(
        "_spread", expr("_size * _squares - _total * _total")
    ).drop("_squares")


def _exceeds_bound(count: Column, rule: SpikeRule, times: int = 1) -> Column:
    excess = col("_size") * count.cast(_WIDE_INTEGER_TYPE) - col("_total") * times
    return rule.is_beyond_sigmas(excess, col("_spread") * times**2)


def is_spike(count: Column, rule: SpikeRule) -> Column:
    """Return whether the count is a spike under the rule. Requires the columns from :func:`with_baseline`."""
    return (count > rule.min_count) & _exceeds_bound(count, rule)


def _with_anomaly_scores(df: DataFrame, count: Column, rule: SpikeRule) -> DataFrame:
    average = col("_total").cast("double") / col("_size")
    stddev = sqrt(col("_spread").cast("double")) / col("_size")
    return df.withColumns(
        {
            "rolling_average": average,
            "rolling_deviation": stddev,
            "threshold": stddev * rule.sigmas,
            "upper_bound": average + stddev * rule.sigmas,
            "is_anomaly": is_spike(count, rule),
            "severity": alerts.severity(_exceeds_bound(count, rule, times=2)),
        }
    ).drop("_size", "_total", "_spread")


def score_rolling(
    counts: DataFrame, key: str = "country_prefix", rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Score each window against the key's latest non-empty windows, including the current one.

    A window included in its own baseline of n windows is at most sqrt(n - 1) standard deviations
    above the mean, so at three sigmas a key's first ten windows cannot alert.
    """
    calls = col("calls")
    windows_df = counts.withColumns(
        {
            "window_end": rule.window_end(),
            "prev_calls": lag(calls, 1, 0).over(_time_ordered_window(key)),
        }
    )
    frame = _time_ordered_window(key).rowsBetween(1 - rule.history, Window.currentRow)
    return _with_anomaly_scores(with_baseline(windows_df, calls, frame), calls, rule)


def score_trailing(
    counts: DataFrame, key: str = "country_prefix", rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Score each window against the preceding windows only, dropping windows without a full history."""
    calls = col("calls")
    baselines_df = with_baseline(
        counts, calls, _time_ordered_window(key).rowsBetween(-rule.history, -1)
    )
    scored_df = _with_anomaly_scores(
        baselines_df.filter(col("_size") == rule.history), calls, rule
    )
    return scored_df.withColumn("window_end", rule.window_end())


def score_zero_filled(
    counts: DataFrame,
    key: str,
    period: Column,
    count: str = "calls",
    rule: SpikeRule = DEFAULT_RULE,
) -> DataFrame:
    """Score each period against the consecutive periods up to and including it, treating missing periods as 0.

    ``period`` is the integer index of each period. Zeros do not affect a sum, so a range frame
    handles the gaps without generating filler rows.
    """
    period_window = Window.partitionBy(key).orderBy("_period")
    prev_count = coalesce(F.sum(count).over(period_window.rangeBetween(-1, -1)), lit(0))
    periods_df = counts.withColumn("_period", period).withColumn(
        f"prev_{count}", prev_count
    )
    frame = period_window.rangeBetween(1 - rule.history, Window.currentRow)
    return _with_anomaly_scores(
        with_baseline(periods_df, col(count), frame, rule.history), col(count), rule
    ).drop("_period")


def score_deviations(
    counts: DataFrame, key: str = "country_prefix", rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Score each window using the sample standard deviation of recent residuals (count minus rolling mean)."""
    frame = _time_ordered_window(key).rowsBetween(1 - rule.history, Window.currentRow)
    # Scaling by the LCM makes the mean an integer for every frame size up to rule.history.
    scale = lcm(*range(1, rule.history + 1))
    calls = col("calls")
    size = col("_size")
    scaled_residual = col("_distance")
    means_df = counts.withColumns(
        {"_size": F.count("*").over(frame), "_total": F.sum(calls).over(frame)}
    ).withColumns(
        {
            "rolling_average": col("_total") / size,
            "_distance": calls * scale
            - col("_total") * clock.floor_div(lit(scale), size),
        }
    )
    variance_divisor = size * (size - 1)
    stddev = sqrt(try_divide(col("_spread").cast("double"), variance_divisor)) / scale
    is_outlier = rule.is_beyond_sigmas(
        scaled_residual.cast(_WIDE_INTEGER_TYPE), col("_spread"), variance_divisor
    )
    scores = {
        "window_end": rule.window_end(),
        "deviation": scaled_residual / scale,
        "rolling_deviation": stddev,
        "upper_bound": col("rolling_average") + stddev * rule.sigmas,
        "is_anomaly": (calls > rule.min_count) & is_outlier,
    }
    return (
        with_baseline(means_df, scaled_residual, frame)
        .withColumns(scores)
        .drop("_size", "_total", "_spread", "_distance")
    )


def with_prior_window_stats(
    counts: DataFrame, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Add each window's rolling baseline statistics, excluding the window itself."""
    return with_baseline(
        counts,
        col("calls"),
        _time_ordered_window("country_prefix").rowsBetween(1 - rule.history, -1),
    )


def would_alert(count: Column, rule: SpikeRule = DEFAULT_RULE) -> Column:
    """Return whether a window from :func:`with_prior_window_stats` would alert if it closed with this count."""
    size = col("_size")
    excess = size * count.cast(_WIDE_INTEGER_TYPE) - col("_total")
    # Adding the count to the baseline updates _spread to ((size + 1) * _spread + excess ** 2) / size.
    updated_spread_numerator = (size + 1) * col("_spread") + excess * excess
    return (count > rule.min_count) & rule.is_beyond_sigmas(
        excess, updated_spread_numerator, size
    )


def select_alerts(scored_df: DataFrame) -> DataFrame:
    """Filter to anomalous windows and add an ``alert_id``."""
    return scored_df.filter("is_anomaly").select(
        alerts.alert_id("country_prefix", "window_end").alias("alert_id"), "*"
    )


def build_snapshot(counts: DataFrame, rule: SpikeRule = DEFAULT_RULE) -> DataFrame:
    """Build a snapshot of the detector state: the counts of each prefix's latest windows, oldest first."""
    newest_first = Window.partitionBy("country_prefix").orderBy(desc("window_start"))
    recent_df = counts.withColumn("_age", row_number().over(newest_first)).filter(
        col("_age") <= rule.history
    )
    return recent_df.groupBy("country_prefix").agg(
        sort_array(collect_list(struct("window_start", "calls")))["calls"].alias(
            "history"
        ),
        F.max(rule.window_end()).alias("last_window_end"),
        F.sum("calls").alias("total"),
        F.sum(col("calls").cast(_WIDE_INTEGER_TYPE) * col("calls"))
        .try_cast("long")
        .alias("sum_of_squares"),
    )


def resume_from_snapshot(
    snapshot_df: DataFrame, counts: DataFrame, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Expand a snapshot's history into window counts and union it with the later ``counts``, flagged ``is_new``.

    Counts already covered by the snapshot are dropped, so a stream can be replayed from an earlier
    offset. Only the order of the restored windows matters, so they are assigned contiguous start times.
    """
    history_df = snapshot_df.select("*", posexplode("history").alias("index", "calls"))
    window_start = clock.add_seconds(
        "last_window_end", (col("index") - F.size("history")) * rule.window_seconds
    )
    windows_df = history_df.select(
        "country_prefix", window_start.alias("window_start"), "calls", "last_window_end"
    ).unionByName(
        counts.select("country_prefix", "window_start", "calls"),
        allowMissingColumns=True,
    )
    flagged_df = windows_df.withColumns(
        {
            "is_new": col("last_window_end").isNull(),
            "_covered_until": F.max("last_window_end").over(
                Window.partitionBy("country_prefix")
            ),
        }
    )
    is_replayed = coalesce(
        col("is_new") & (col("window_start") < col("_covered_until")), lit(False)
    )
    return flagged_df.filter(~is_replayed).select(
        "country_prefix", "window_start", "calls", "is_new"
    )
