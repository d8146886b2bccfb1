"""Windowed call counts by prefix or country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from trunkwatch.functions import clock, phone
from trunkwatch.functions.strict_json import PAYLOAD
from trunkwatch.functions.text import fill_template
from trunkwatch.operators.call_records import (
    WINDOW_SECONDS,
    international,
    count_calls_by_prefix,
)
from trunkwatch.operators.lateness import ALLOWED_LATENESS_SECONDS
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.sources.tables import CALL_EVENTS, SIP_RAW
from trunkwatch.streaming.job import Replay, Report, StreamJob, create_scratch_output
from trunkwatch.streaming.merge import MergedTable
from trunkwatch.streaming.progress import WatermarkTracker, Step
from trunkwatch.streaming.windows import ArrivalWindowCounter

MISSING_ADDRESS = "+0000"


def count_prefixes(
    job: StreamJob, source: Source, output: Sink, window_seconds: int = WINDOW_SECONDS
) -> Report:
    """Count all calls in the raw messages, including domestic calls, per number prefix and window."""
    window_counter = ArrivalWindowCounter(job, ["country_prefix"], window_seconds)
    address = coalesce(
        PAYLOAD.members(["from_address"])["from_address"], lit(MISSING_ADDRESS)
    )
    messages = PAYLOAD.parse(job.read(source, SIP_RAW.schema, spread=True)).select(
        "topic_partition",
        "arrived_at",
        when(PAYLOAD.is_object(), phone.prefix(address)).alias("country_prefix"),
    )
    is_call = col("country_prefix").isNotNull()
    line = fill_template(
        "Country Prefix: {}, Call Count: {}", "country_prefix", "calls"
    )

    def process_batch(batch: DataFrame, step: Step) -> None:
        if (
            closed_windows := window_counter.advance(batch.filter(is_call), step)
        ) is not None:
            output.write_batch(
                closed_windows.withColumn("line", line), step.batch_id, value="line"
            )

    return WatermarkTracker(job).for_each_step(
        job.counting(messages, read=True, calls=is_call), process_batch
    )


def call_prefix_counter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`count_prefixes` on the raw call topic and return the window counts."""
    output = create_scratch_output(spark)
    count_prefixes(Replay(spark), SIP_RAW.folder(data_dir), output)
    return output.read(
        spark,
        "country_prefix string, window_start timestamp, calls bigint, line string",
    )


def count_sliding_windows(
    job: StreamJob,
    source: Source,
    output: Sink,
    window_seconds: int = 3 * WINDOW_SECONDS,
    slide_seconds: int = WINDOW_SECONDS,
) -> Report:
    """Count international calls per prefix in sliding windows, for smoother monitoring."""
    window_counter = ArrivalWindowCounter(
        job, ["country_prefix"], window_seconds, slide_seconds
    )
    calls = job.read(source, CALL_EVENTS.schema).select(
        "topic_partition", "arrived_at", "from_address"
    )

    def process_batch(batch: DataFrame, step: Step) -> None:
        if (
            closed_windows := window_counter.advance(international(batch), step)
        ) is not None:
            job.write_counted(closed_windows, output, step.batch_id, windows=True)

    return WatermarkTracker(job).for_each_step(calls, process_batch)


def sliding_prefix_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return international call counts per prefix in 15-minute windows that slide every 5 minutes."""
    output = create_scratch_output(spark)
    count_sliding_windows(Replay(spark), CALL_EVENTS.folder(data_dir), output)
    return output.read(
        spark,
        "country_prefix string, window_start timestamp, window_end timestamp, calls bigint",
    )


def window_count_table(path: str) -> MergedTable:
    """Return the table of call counts per prefix and event-time window.

    The table is partitioned by day so that each batch touches only the days it contains.
    """

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("country_prefix", "window_start").agg(
            F.sum("calls").alias("calls"),
            F.sum("late_calls").alias("late_calls"),
            F.max("last_arrived_at").alias("last_arrived_at"),
        )

    schema = "country_prefix string, window_start timestamp, calls bigint, late_calls bigint, last_arrived_at timestamp"
    return MergedTable(
        path, schema, aggregate_counts, "day", clock.utc_date("window_start")
    )


def merge_window_counts(job: StreamJob, source: Source, table: str) -> Report:
    """Upsert window counts into the table, so that late calls are counted instead of dropped."""
    window_start = clock.window_start("record_ts", WINDOW_SECONDS)
    is_late = col("arrived_at") >= clock.add_seconds(
        window_start, WINDOW_SECONDS + ALLOWED_LATENESS_SECONDS
    )
    calls = international(job.read(source, CALL_EVENTS.schema)).select(
        "country_prefix",
        window_start.alias("window_start"),
        lit(1).alias("calls"),
        is_late.cast("int").alias("late_calls"),
        col("arrived_at").alias("last_arrived_at"),
    )
    return job.for_each_batch(
        job.counting(calls, merged=True), window_count_table(table).merge
    )


def window_counts_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`merge_window_counts` on the calls in several batches and return the resulting table."""
    table_path = create_scratch_output(spark).path
    calls = CALL_EVENTS.in_batches(
        spark, data_dir, ["from_address", "record_ts", "arrived_at"]
    )
    merge_window_counts(Replay(spark), calls, table_path)
    return window_count_table(table_path).read(spark)


def foreign_country_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign calls by declared country and window, including how many the prefix rule would miss."""
    declared_foreign = col("from_address").isNotNull() & ~col("from_country_code").isin(
        *phone.HOME_COUNTRY_CODES
    )
    return (
        CALL_EVENTS.read(spark, data_dir)
        .filter(declared_foreign)
        .groupBy(
            "from_country_code",
            clock.window_start("record_ts", WINDOW_SECONDS).alias("window_start"),
        )
        .agg(
            count("*").alias("calls"),
            count_if(~phone.is_foreign("from_address")).alias("missed_by_prefix_rule"),
        )
    )


def window_count_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count international calls per prefix and arrival-time window, with a readable label in local time."""
    counts = count_calls_by_prefix(CALL_EVENTS.read(spark, data_dir), "arrived_at")
    bounds = clock.local_time_text("window_start"), clock.local_time_text("window_end")
    return counts.withColumn(
        "window_end", clock.add_seconds("window_start", WINDOW_SECONDS)
    ).select(
        "country_prefix",
        "window_start",
        "window_end",
        "calls",
        fill_template(
            "Window[{} to {}] {}: {} calls", *bounds, "country_prefix", "calls"
        ).alias("label"),
    )
