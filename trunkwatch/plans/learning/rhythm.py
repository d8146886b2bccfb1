"""Daily traffic profiles per prefix, used for next-day forecasting and for clustering similar prefixes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sqrt,
    struct,
    timestamp_seconds,
    transform,
    weekday,
    when,
)

from trunkwatch.functions import clock
from trunkwatch.operators import kmeans
from trunkwatch.operators.call_records import international
from trunkwatch.operators.materialize import materialize
from trunkwatch.sources.tables import CALL_EVENTS

_HOURS = list(range(24))
# Maximum smoothing weight given to adjacent hours, and the call count at which that weight is halved.
_NEIGHBOUR_SHARE, _NEIGHBOUR_CALLS = 0.6, 100
# Prior strength: the call count at which a prefix's observed weekday/weekend effect gets half weight.
_DAY_TYPE_PRIOR_CALLS = 30

_NUM_CLUSTERS = 4
_MIN_PROFILE_CALLS = 24


def count_hourly_calls(calls: DataFrame) -> DataFrame:
    """Count international ``calls`` per ``country_prefix``, UTC ``day`` since the epoch and ``hour`` of day."""
    day = clock.window_index("record_ts", clock.DAY)
    hour = clock.utc_hour_of_day("record_ts")
    by_hour = international(calls).groupBy(
        "country_prefix", day.alias("day"), hour.alias("hour")
    )
    return by_hour.agg(count("*").alias("calls"))


def _is_weekend(day: Column) -> Column:
    return weekday(date_from_unix_date(day.cast("int"))) >= 5


def _clip_outliers(history: DataFrame, days: list[int]) -> DataFrame:
    """Zero-fill hourly ``calls`` over ``days`` and clip them at about 3 Poisson sigmas above the prefix-hour median."""
    hourly_grid = (
        history.select("country_prefix")
        .distinct()
        .withColumn("day", explode(lit(days).cast("array<bigint>")))
        .withColumn("hour", explode(lit(_HOURS)))
    )
    median = F.median("calls").over(Window.partitionBy("country_prefix", "hour"))
    filled = hourly_grid.join(history, hourly_grid.columns, "left").fillna({"calls": 0})
    return filled.withColumn(
        "calls", least("calls", floor(median + 3 * sqrt(median) + 1))
    )


def forecast_day(counts: DataFrame, day: int) -> DataFrame:
    """Predict ``forecast_calls`` per prefix and ``hour`` of a day from :func:`count_hourly_calls` for earlier days.

    The rate is the hour's historical mean after clipping outliers, smoothed where calls are sparse and
    scaled by day type (weekday or weekend). The forecast is the median of a Poisson distribution with
    that rate, which minimizes absolute error and is 0 for the many low-traffic prefixes.
    """
    history = counts.filter(col("day") < day)
    days = [row.day for row in history.select("day").distinct().collect()]
    is_same_day_type = _is_weekend(col("day")) == _is_weekend(lit(day))
    by_hour = _clip_outliers(history, days).groupBy("country_prefix", "hour")
    profile = by_hour.agg(
        F.sum("calls").alias("calls"),
        F.sum(when(is_same_day_type, col("calls")).otherwise(0)).alias(
            "same_kind_calls"
        ),
        avg(is_same_day_type.cast("int")).alias("same_kind_share"),
    )

    prefix_window = Window.partitionBy("country_prefix")
    ordered_window = prefix_window.orderBy("hour")
    calls = col("calls")
    prev_calls = coalesce(
        lag(calls).over(ordered_window), max_by(calls, "hour").over(prefix_window)
    )
    next_calls = coalesce(
        lead(calls).over(ordered_window), min_by(calls, "hour").over(prefix_window)
    )
    neighbour_avg = (prev_calls + next_calls) / 2
    smoothed = calls + (neighbour_avg - calls) * _NEIGHBOUR_SHARE * _NEIGHBOUR_CALLS / (
        _NEIGHBOUR_CALLS + calls + neighbour_avg
    )
    observed = F.sum("same_kind_calls").over(prefix_window)
    expected = F.sum(calls).over(prefix_window) * col("same_kind_share")
    rate = (
        smoothed
        / max(len(days), 1)
        * (observed + _DAY_TYPE_PRIOR_CALLS)
        / (expected + _DAY_TYPE_PRIOR_CALLS)
    )
    return profile.select(
        "country_prefix",
        "hour",
        floor(rate + 0.3).cast("double").alias("forecast_calls"),
    )


def prefix_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest :func:`forecast_day` on the last day of calls, alongside actuals and a naive previous-day baseline."""
    counts = materialize(count_hourly_calls(CALL_EVENTS.read(spark, data_dir)))
    last_day = counts.agg(F.max("day")).first()[0] or 0
    backtest = forecast_day(counts, last_day)
    for name, day in {"actual_calls": last_day, "naive_calls": last_day - 1}.items():
        day_counts = counts.filter(col("day") == day).select(
            "country_prefix", "hour", col("calls").alias(name)
        )
        backtest = backtest.join(day_counts, ["country_prefix", "hour"], "left").fillna(
            {name: 0}
        )
    hour_start = timestamp_seconds(
        col("hour").cast("long") * clock.HOUR + last_day * clock.DAY
    )
    return backtest.select(
        "country_prefix",
        hour_start.alias("hour_start"),
        "actual_calls",
        "naive_calls",
        "forecast_calls",
    )


def build_daily_profiles(calls: DataFrame) -> DataFrame:
    """Build a ``vector`` of the share of calls in each UTC hour of day, for each prefix with enough ``calls``."""
    hourly_counts = (
        international(calls)
        .groupBy("country_prefix", clock.utc_hour_of_day("record_ts").alias("hour"))
        .count()
    )
    prefixes = hourly_counts.groupBy("country_prefix").agg(
        F.sum("count").alias("calls"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
    )
    shares = transform(
        lit(_HOURS), lambda hour: coalesce(col("by_hour")[hour], lit(0)) / col("calls")
    )
    return (
        prefixes.filter(col("calls") >= _MIN_PROFILE_CALLS)
        .withColumn("vector", shares)
        .drop("by_hour")
    )


def prefix_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group prefixes into four clusters by daily profile for threshold tuning, each named by its smallest prefix."""
    profiles = materialize(build_daily_profiles(CALL_EVENTS.read(spark, data_dir)))
    # A low-traffic prefix's profile is mostly noise, so a cluster seeded from it would remain a singleton.
    points = profiles.withColumn("seed_weight", F.pow("calls", 2))
    return kmeans.cluster(points, "country_prefix", _NUM_CLUSTERS).drop(
        "vector", "seed_weight"
    )
