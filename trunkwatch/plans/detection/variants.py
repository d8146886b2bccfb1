"""Alternative spike detectors, each addressing a limitation of the rolling detector. All use event time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from trunkwatch.functions import clock
from trunkwatch.operators import spike_free, spikes
from trunkwatch.operators.call_records import (
    INBOUND,
    WINDOW_SECONDS,
    count_calls_by_prefix,
)
from trunkwatch.operators.materialize import materialize
from trunkwatch.sources.tables import CALL_EVENTS

_WINDOW_COLUMNS = ("country_prefix", "window_end", "calls")
_STATISTIC_COLUMNS = ("rolling_average", "rolling_deviation", "upper_bound")
_SEASONAL_DAYS = 3
_SEASONAL_FACTOR = 3


def volte_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in inbound international calls carried by VoLTE providers."""
    is_inbound_volte = (col("direction") == INBOUND) & col(
        "service_provider"
    ).startswith("volte")
    counts = count_calls_by_prefix(
        CALL_EVENTS.read(spark, data_dir).filter(is_inbound_volte)
    )
    return (
        spikes.score_rolling(counts)
        .filter("is_anomaly")
        .select(*_WINDOW_COLUMNS, *_STATISTIC_COLUMNS)
    )


def deviation_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes using the standard deviation of rolling-mean residuals, which a steady trend does not inflate."""
    scored = spikes.score_deviations(
        count_calls_by_prefix(CALL_EVENTS.read(spark, data_dir))
    )
    alerts = scored.filter("is_anomaly")
    return alerts.select(
        *_WINDOW_COLUMNS,
        "rolling_average",
        "deviation",
        "rolling_deviation",
        "upper_bound"
    )


def zero_filled_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes against the last hour, zero-filling empty windows so that low-volume prefixes can also alert."""
    counts = count_calls_by_prefix(CALL_EVENTS.read(spark, data_dir)).withColumn(
        "window_end", spikes.DEFAULT_RULE.window_end()
    )
    scored = spikes.score_zero_filled(
        counts, "country_prefix", clock.window_index("window_start", WINDOW_SECONDS)
    )
    return scored.filter("is_anomaly").select(
        *_WINDOW_COLUMNS, "prev_calls", *_STATISTIC_COLUMNS
    )


def trailing_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes against the twelve preceding windows.

    The baseline excludes the current window, so a spike cannot raise its own upper bound and can reach CRITICAL.
    """
    scored = spikes.score_trailing(
        count_calls_by_prefix(CALL_EVENTS.read(spark, data_dir))
    )
    return scored.filter("is_anomaly").select(
        *_WINDOW_COLUMNS, *_STATISTIC_COLUMNS, "severity"
    )


def spike_free_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes against the last twelve non-anomalous windows, so a long attack cannot inflate the baseline."""
    return spike_free.find_spikes(
        count_calls_by_prefix(CALL_EVENTS.read(spark, data_dir))
    )


def seasonal_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose call count exceeds three times the mean for the same hour on the previous three days.

    This catches gradual increases in traffic.
    """
    counts = count_calls_by_prefix(
        CALL_EVENTS.read(spark, data_dir), seconds=clock.HOUR
    )
    hourly_counts = materialize(
        counts.withColumn("hour", clock.window_index("window_start", clock.HOUR))
    )
    prefix_window = Window.partitionBy("country_prefix").orderBy("hour")
    offsets = (-24 * days for days in range(1, _SEASONAL_DAYS + 1))
    prior_days_total = sum(
        coalesce(
            F.sum("calls").over(prefix_window.rangeBetween(offset, offset)), lit(0)
        )
        for offset in offsets
    )
    first_scored_hour = hourly_counts.select(
        F.min("hour") + 24 * _SEASONAL_DAYS
    ).scalar()
    calls = col("calls")
    return (
        hourly_counts.withColumn("earlier", prior_days_total)
        .filter(
            (col("hour") >= first_scored_hour) & (calls > spikes.DEFAULT_RULE.min_count)
        )
        .filter(calls * _SEASONAL_DAYS > col("earlier") * _SEASONAL_FACTOR)
        .select(
            "country_prefix",
            col("window_start").alias("hour_start"),
            "calls",
            (col("earlier") / _SEASONAL_DAYS).alias("baseline"),
        )
    )
