"""Batch detector jobs that backfill score history and build state snapshots from stored calls."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trunkwatch.functions import clock
from trunkwatch.operators import spikes
from trunkwatch.operators.call_records import count_calls_by_prefix
from trunkwatch.operators.materialize import observe_counts
from trunkwatch.operators.spikes import DEFAULT_RULE, SpikeRule
from trunkwatch.sources import files
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.sources.tables import CALL_EVENTS
from trunkwatch.sources.versioned import VersionedTable
from trunkwatch.streaming.job import Report, create_scratch_output

_COMPLETE_BEFORE_PREFIX = "_complete_before_"
_HISTORY_SCHEMA = (
    "country_prefix string, window_start timestamp, calls bigint, prev_calls bigint, rolling_average double, "
    "rolling_deviation double, threshold double, upper_bound double, is_anomaly boolean"
)


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of scored windows, partitioned by UTC day."""
    return VersionedTable(spark, path, _HISTORY_SCHEMA, "day")


def filter_calls_by_date_range(
    calls: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Filter calls by event time to an inclusive UTC date range, in a form that allows predicate pushdown."""
    if first_day > date.min:
        calls = calls.filter(col("record_ts") >= clock.parse_utc(lit(str(first_day))))
    if last_day < date.max:
        calls = calls.filter(
            col("record_ts") < clock.parse_utc(lit(str(last_day + timedelta(days=1))))
        )
    return calls


def backfill_history(
    spark: SparkSession,
    source: Source,
    table: str,
    first_day: date = date.min,
    last_day: date = date.max,
    rule: SpikeRule = DEFAULT_RULE,
) -> Report:
    """Score stored calls by event time and overwrite the given days of the history table (all by default).

    The last twelve windows of a low-traffic prefix can be arbitrarily old. Earlier counts are read from
    the table as far as it is complete from the beginning, and only the calls from that point through
    ``last_day`` are scanned.
    """
    history = history_table(spark, table)
    markers = files.glob(spark, f"{table}/{_COMPLETE_BEFORE_PREFIX}*")
    complete_before = max(
        (
            date.fromisoformat(marker.split(_COMPLETE_BEFORE_PREFIX)[-1])
            for marker in markers
        ),
        default=date.min,
    )
    scan_from = min(first_day, complete_before)
    calls = filter_calls_by_date_range(
        source.read(spark, CALL_EVENTS.schema), scan_from, last_day
    )
    counts = count_calls_by_prefix(calls, seconds=rule.window_seconds)
    if stored_days := [day for day in history.partitions() if day < str(scan_from)]:
        counts = counts.unionByName(history.read(stored_days).select(counts.columns))
    scored = spikes.score_rolling(counts, rule=rule)
    with_day = scored.drop("window_end", "severity").withColumn(
        "day", clock.utc_date("window_start")
    )
    rebalanced = with_day.filter(col("day") >= str(first_day)).hint("rebalance", "day")
    windows, metrics = observe_counts(
        rebalanced, windows=True, alerts=col("is_anomaly")
    )

    def list_partitions_in_range() -> list[str]:
        return [
            day
            for day in history.partitions()
            if str(first_day) <= day <= str(last_day)
        ]

    history.commit(
        history.latest_version() + 1, windows, replacing=list_partitions_in_range()
    )
    # The latest day may still be receiving calls, so the marker excludes it and the next run recounts it.
    if (first_day - complete_before).days <= 1 and list_partitions_in_range():
        files.make_folder(
            spark, f"{table}/{_COMPLETE_BEFORE_PREFIX}{max(list_partitions_in_range())}"
        )
    return metrics.get


def anomaly_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`backfill_history` and return the rolling statistics for every prefix and window."""
    table_path = create_scratch_output(spark).path
    backfill_history(spark, CALL_EVENTS.folder(data_dir), table_path)
    return history_table(spark, table_path).read()


def write_snapshot(
    spark: SparkSession,
    source: Source,
    output: Sink,
    previous: Source | None = None,
    rule: SpikeRule = DEFAULT_RULE,
) -> Report:
    """Write a snapshot of each prefix's latest counts by arrival time, to warm-start a new or upgraded detector.

    If a ``previous`` snapshot is given, the source only needs to contain the windows after it.
    """
    counts = count_calls_by_prefix(
        source.read(spark, CALL_EVENTS.schema), "arrived_at", rule.window_seconds
    )
    if previous is not None:
        counts = spikes.resume_from_snapshot(
            previous.read(spark, spikes.SNAPSHOT_SCHEMA), counts, rule
        )
    snapshot, metrics = observe_counts(
        spikes.build_snapshot(counts, rule), prefixes=True
    )
    output.write(snapshot)
    return metrics.get


def detector_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`write_snapshot` on all stored calls and return the snapshot."""
    output = create_scratch_output(spark)
    write_snapshot(spark, CALL_EVENTS.folder(data_dir), output)
    return output.read(spark, spikes.SNAPSHOT_SCHEMA)
