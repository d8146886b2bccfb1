"""Alert triage reports for the fraud team: incidents, top callers and review outcomes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, when

from trunkwatch.functions import clock, phone
from trunkwatch.operators import spikes
from trunkwatch.operators.call_records import (
    OUTBOUND,
    WINDOW_SECONDS,
    count_per_window,
    international,
    get_latest_verdicts,
    count_calls_by_prefix,
)
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.ranking import most_frequent, top_n_per_group
from trunkwatch.sources.tables import CALL_EVENTS, CALLER_REVIEWS

_EPISODE_GAP_SECONDS = clock.HOUR
_NUM_TOP_CALLERS = 5


def join_calls_to_alerts(calls: DataFrame, key: str = "country_prefix") -> DataFrame:
    """Return the calls in anomalous windows, adding ``window_end``, ``window_calls`` and ``upper_bound``."""
    scored = spikes.score_rolling(count_per_window(calls, key, "record_ts"), key)
    alerts = scored.filter("is_anomaly").select(
        key,
        "window_start",
        "window_end",
        col("calls").alias("window_calls"),
        "upper_bound",
    )
    windowed_calls = calls.withColumn(
        "window_start", clock.window_start("record_ts", WINDOW_SECONDS)
    )
    return SkewSafeLookup(alerts, [key, "window_start"]).join(
        windowed_calls, spread_by="record_id"
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each prefix's alerts into episodes with a one-hour maximum gap, so an attack pages the team once."""
    alerts = spikes.score_rolling(
        count_calls_by_prefix(CALL_EVENTS.read(spark, data_dir))
    ).filter("is_anomaly")
    prefix_window = Window.partitionBy("country_prefix").orderBy("window_start")
    is_new_episode = col("window_start") > clock.add_seconds(
        lag("window_start").over(prefix_window), _EPISODE_GAP_SECONDS
    )
    return (
        alerts.withColumn("opens", when(is_new_episode, 1))
        .withColumn("episode", count("opens").over(prefix_window))
        .groupBy("country_prefix", "episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            count("*").alias("alerts"),
            F.sum("calls").alias("alert_calls"),
            F.max("calls").alias("peak_calls"),
        )
        .drop("episode")
    )


def alert_top_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's top five callers by call count, with their share of calls and distinct callee count."""
    alert_keys = ["country_prefix", "window_end"]
    caller_counts = (
        join_calls_to_alerts(international(CALL_EVENTS.read(spark, data_dir)))
        .groupBy(*alert_keys, "window_calls", "from_address")
        .agg(count("*").alias("calls"), count_distinct("to_address").alias("callees"))
    )
    share = (col("calls") / col("window_calls")).alias("share")
    top_callers = top_n_per_group(
        caller_counts, alert_keys, "calls", "from_address", _NUM_TOP_CALLERS
    )
    return top_callers.select(
        *alert_keys, "position", "from_address", "calls", share, "callees"
    )


def toll_fraud_destination_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in outbound calls to a foreign prefix, a sign of line hijacking, and report the top caller."""
    outbound_calls = CALL_EVENTS.read(spark, data_dir).filter(
        (col("direction") == OUTBOUND) & phone.is_foreign("to_address")
    )
    calls = join_calls_to_alerts(
        outbound_calls.withColumn("destination_prefix", phone.prefix("to_address")),
        "destination_prefix",
    )
    alert_cols = ["destination_prefix", "window_end", "calls", "upper_bound"]
    caller_counts = (
        calls.withColumnRenamed("window_calls", "calls")
        .groupBy(*alert_cols, "from_address")
        .count()
    )
    return caller_counts.groupBy(*alert_cols).agg(
        count("from_address").alias("callers"),
        most_frequent("from_address", "count").alias("top_caller"),
    )


def alert_review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each alert's calls by the caller's latest review verdict, to help identify false positives."""
    calls = join_calls_to_alerts(international(CALL_EVENTS.read(spark, data_dir)))
    caller_counts = calls.groupBy(
        "country_prefix", "window_end", col("from_address").alias("address")
    ).count()
    is_fraud = col("is_fraud")
    outcomes = {
        "fraud_calls": is_fraud,
        "clean_calls": ~is_fraud,
        "unreviewed_calls": is_fraud.isNull(),
    }
    return (
        caller_counts.join(
            get_latest_verdicts(CALLER_REVIEWS.read(spark, data_dir)), "address", "left"
        )
        .groupBy("country_prefix", "window_end")
        .agg(
            F.sum("count").alias("calls"),
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in outcomes.items()
            ),
        )
    )
