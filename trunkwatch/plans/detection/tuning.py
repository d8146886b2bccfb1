"""What-if analyses for tuning the detector's settings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)

from trunkwatch.functions import clock
from trunkwatch.operators import spikes
from trunkwatch.operators.call_records import (
    WINDOW_SECONDS,
    count_per_window,
    international,
    count_calls_by_prefix,
)
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import materialize
from trunkwatch.operators.ordered import OrderedRows
from trunkwatch.sources.tables import CALL_EVENTS

_SWEEP_WINDOW_MINUTES = [5, 15, 60]
_SWEEP_SIGMAS = [1, 2, 3]


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the alerts raised at 1, 2 and 3 standard deviations with 5-, 15- and 60-minute windows."""
    window_minutes = explode(lit(_SWEEP_WINDOW_MINUTES)).alias("window_minutes")
    calls = col("calls")
    # Roll up longer windows from the shortest so that the calls are scanned only once.
    window_start = clock.window_start(
        "window_start", col("window_minutes").cast("long") * clock.MINUTE
    )
    counts = (
        count_calls_by_prefix(CALL_EVENTS.read(spark, data_dir))
        .select("*", window_minutes)
        .groupBy("window_minutes", "country_prefix", window_start.alias("start"))
        .agg(F.sum(calls).alias("calls"))
    )
    history_window = Window.partitionBy("window_minutes", "country_prefix").orderBy(
        "start"
    )
    baselines = spikes.with_baseline(
        counts, calls, history_window.rowsBetween(1 - spikes.DEFAULT_RULE.history, 0)
    )
    alert_flags = (
        struct(
            lit(sigmas).alias("sigmas"),
            spikes.is_spike(calls, spikes.SpikeRule(sigmas=sigmas)).alias("alert"),
        )
        for sigmas in _SWEEP_SIGMAS
    )
    scored = baselines.select(
        "window_minutes", "country_prefix", "calls", inline(array(*alert_flags))
    )
    param_grid = (
        spark.range(1)
        .select(window_minutes)
        .withColumn("sigmas", explode(lit(_SWEEP_SIGMAS)))
    )
    is_alert = col("alert")
    return (
        scored.unionByName(param_grid, allowMissingColumns=True)
        .groupBy("window_minutes", "sigmas")
        .agg(
            count(calls).alias("windows"),
            count_if(is_alert).alias("alerts"),
            count_distinct(when(is_alert, col("country_prefix"))).alias("prefixes"),
            F.sum(when(is_alert, calls).otherwise(0)).alias("alert_calls"),
        )
    )


def time_mode_alert_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows that alert by event time, arrival time or both, with the call count for each mode."""
    calls = international(CALL_EVENTS.read(spark, data_dir))
    calls_by_mode = calls.select(
        "country_prefix",
        posexplode(array("record_ts", "arrived_at")).alias("mode", "time"),
    )
    counts = count_per_window(
        calls_by_mode.withColumn("series", struct("country_prefix", "mode")),
        "series",
        "time",
    )
    is_event_time = col("series.mode") == 0
    comparison = (
        spikes.score_rolling(counts, "series")
        .groupBy("series.country_prefix", "window_end")
        .agg(
            F.sum(when(is_event_time, col("calls")).otherwise(0)).alias("event_calls"),
            F.sum(when(~is_event_time, col("calls")).otherwise(0)).alias(
                "arrival_calls"
            ),
            bool_or(is_event_time & col("is_anomaly")).alias("event"),
            bool_or(~is_event_time & col("is_anomaly")).alias("arrival"),
        )
    )
    is_event_alert = col("event")
    is_arrival_alert = col("arrival")
    found_by = (
        when(is_event_alert & is_arrival_alert, "both")
        .when(is_event_alert, "event_only")
        .otherwise("arrival_only")
    )
    return (
        comparison.filter(is_event_alert | is_arrival_alert)
        .withColumn("found_by", found_by)
        .drop("event", "arrival")
    )


def alert_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency added by waiting for each alert's window to close.

    Reports when the running call count first crossed the alert threshold and how many calls followed.
    """
    window_keys = ["country_prefix", "window_start"]
    calls = international(CALL_EVENTS.read(spark, data_dir))
    counts = count_per_window(calls, "country_prefix", "record_ts")
    alerts = spikes.with_prior_window_stats(counts).filter(
        spikes.would_alert(col("calls"))
    )
    windowed_calls = calls.withColumn(
        "window_start", clock.window_start("record_ts", WINDOW_SECONDS)
    )
    alert_calls = materialize(
        SkewSafeLookup(alerts, window_keys).join(
            windowed_calls.select(*window_keys, "record_id", "record_ts"), "record_id"
        )
    )
    ordered_calls = OrderedRows(
        alert_calls, window_keys, [unix_micros("record_ts"), col("record_id")]
    )
    return (
        ordered_calls.with_running_sums(so_far=lit(1))
        .filter(spikes.would_alert(col("so_far")))
        .groupBy(
            "country_prefix",
            spikes.DEFAULT_RULE.window_end().alias("window_end"),
            "calls",
        )
        .agg(
            F.min("record_ts").alias("certain_at"),
            (count("*") - 1).alias("calls_after"),
        )
        .withColumn("delay_ms", clock.millis_between("certain_at", "window_end"))
    )
