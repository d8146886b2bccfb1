"""Streaming job runner that manages the checkpoint, trigger and metrics of a query."""

import logging
import threading
import uuid
from collections import Counter, deque
from collections.abc import Callable
from datetime import UTC, datetime
from enum import StrEnum
from math import floor, inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, zeroifnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from trunkwatch.operators.materialize import SHORT_LIVED_CACHE_SETTINGS, observe_counts
from trunkwatch.session import default_settings, get_parallelism
from trunkwatch.sources import files
from trunkwatch.sources.endpoints import Folder, Sink, Source
from trunkwatch.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

Report = dict[str, float]

CLOCK_COLUMN = "_clock"

_PROGRESS_POLL_SECONDS = 2
_RETAINED_TICKS = 10
_REPLAY_BYTES_PER_TASK = 128 * 2**20
# Stream setup modifies session-wide state, so it is serialized across jobs that share a SparkSession.
_setup_lock = threading.Lock()


class Mode(StrEnum):
    """Controls when a run terminates.

    ``LIVE`` runs until it is stopped. ``CATCH_UP`` processes the available data and stops, leaving
    open windows for the next run. ``DRAIN`` also closes them, so it must be a checkpoint's final run.
    """

    LIVE = "live"
    CATCH_UP = "catch-up"
    DRAIN = "drain"


class StreamJob:
    """Builds and runs one streaming query. A later run with the same checkpoint resumes it.

    The remaining settings apply to jobs that use a watermark. The watermark reaches a timestamp once all of
    the topic's ``partitions`` are ``max_disorder_seconds`` past it, or once a live job has caught up and the
    clock is ``max_lag_seconds`` past it. Without ``partitions``, only the clock or a drain advances it. Records
    that arrive behind the watermark are written to the ``late`` folder, which is inside the checkpoint by default.

    A live job uses the wall clock, capped at ``clock_until`` (interpreted as UTC if naive). A catch-up run
    ignores the wall clock and advances to ``clock_until`` once it has read all available data.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        mode: Mode = Mode.LIVE,
        interval_seconds: int = 10,
        max_disorder_seconds: int = 30,
        partitions: int | None = None,
        max_lag_seconds: int = 60,
        late: str | None = None,
        clock_until: datetime | None = None,
    ) -> None:
        if clock_until is not None and mode is Mode.DRAIN:
            raise ValueError("a drain closes all windows, so its clock cannot stop")
        self.spark = spark
        self.checkpoint = checkpoint
        self.mode = mode
        self.max_disorder_seconds = max_disorder_seconds
        self.partitions = partitions
        self.late = late or f"{checkpoint}/late"
        self.report: Counter[str] = Counter()
        self._interval_seconds = interval_seconds
        self._max_lag_seconds = max_lag_seconds
        self.clock_end = inf
        if clock_until is not None:
            self.clock_end = floor(
                clock_until.replace(tzinfo=clock_until.tzinfo or UTC).timestamp()
            )
        self._signals = f"{checkpoint}/clock_signals"
        self._signal_writer = files.AtomicFolderWriter(spark, self._signals)
        self._ticks: deque[str] = deque()
        self._has_rate_limit = False
        self._has_clock = False
        self._last_reported_batch = -1
        self._batches_run = 0

    def read(self, source: Source, schema: str, spread: bool = False) -> DataFrame:
        """Read a source as a streaming DataFrame."""
        self._has_rate_limit |= bool(source.max_per_batch)
        return source.stream(self.spark, schema, self.checkpoint, spread)

    def state(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> VersionedTable:
        """Return a state table stored in the checkpoint, to be versioned by micro-batch ID."""
        return VersionedTable(
            self.spark, f"{self.checkpoint}/tables/{name}", schema, partition_by
        )

    def counting(self, rows: DataFrame, **conditions: Column | bool) -> DataFrame:
        """Attach observed metrics that count the stream's rows matching each condition."""
        count_exprs = (
            count_if(lit(condition)).alias(name)
            for name, condition in conditions.items()
        )
        return rows.observe("_".join(conditions), *count_exprs)

    def tally(self, batch_df: DataFrame, **aggregates: Column) -> None:
        """Compute aggregates over one micro-batch and add them to the report."""
        row = batch_df.agg(
            *(zeroifnull(expr).alias(name) for name, expr in aggregates.items())
        ).first()
        self.report.update(row.asDict())

    def write_counted(
        self,
        rows: DataFrame,
        sink: Sink,
        batch_id: int,
        value: str | None = None,
        **conditions: Column | bool,
    ) -> None:
        """Write a micro-batch's results and report the row count for each condition in a single pass."""
        rows, observation = observe_counts(rows, **conditions)
        if sink.write_batch(rows, batch_id, value):
            self.report.update(observation.get)

    def set_aside(self, rows: DataFrame, name: str, batch_id: int) -> None:
        """Write late rows, if there are any, to the ``name`` subfolder of ``late``."""
        if late_count := rows.count():
            Folder(f"{self.late}/{name}").write_batch(rows, batch_id)
            self.report[f"late_{name}"] += late_count
            log.warning(
                "%d rows came after their time had passed; see %s/%s",
                late_count,
                self.late,
                name,
            )

    def with_clock(self, rows: DataFrame) -> DataFrame:
        """Add clock signal rows that set only ``CLOCK_COLUMN``: a watermark in epoch seconds, infinite in a drain."""
        self._has_clock = True
        files.make_folder(self.spark, self._signals)
        signals = self.spark.readStream.option("ignoreMissingFiles", True).text(
            self._signals
        )
        return rows.unionByName(
            signals.select(col("value").cast("double").alias(CLOCK_COLUMN)),
            allowMissingColumns=True,
        )

    def write(self, rows: DataFrame, sink: Sink, value: str | None = None) -> Report:
        """Run the job, appending the stream to ``sink``."""
        return self._run(sink.stream_writer(rows, value))

    def for_each_batch(
        self, rows: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> Report:
        """Run the job, passing each micro-batch and its ID to ``handler``, which must be idempotent."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with files.short_lived_scratch():
                handler(batch_df, batch_id)

        with _setup_lock:
            writer = rows.writeStream.foreachBatch(process_batch)
        return self._run(writer)

    def _run(self, writer: DataStreamWriter) -> Report:
        if self.mode is not Mode.DRAIN and files.exists(
            self.spark, f"{self._signals}/end"
        ):
            raise ValueError(
                f"{self.checkpoint} was drained and would treat every new record as late"
            )
        is_drain = self.mode is Mode.DRAIN
        if self._has_clock and (
            is_drain or (self.mode is Mode.CATCH_UP and self.clock_end < inf)
        ):
            # The final clock signal may share the last micro-batch with data, but must not precede any data.
            if self._has_rate_limit:
                self._run_query(writer)
            signal = (
                ("end", "Infinity")
                if is_drain
                else (f"until-{self.clock_end}", str(self.clock_end))
            )
            self._signal_writer.write_file_once(*signal)
        self._run_query(writer)
        return dict(self.report)

    def _run_query(self, writer: DataStreamWriter) -> None:
        if self.mode is Mode.LIVE:
            writer = writer.trigger(processingTime=f"{self._interval_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        self._tick(None)
        settings = {
            **SHORT_LIVED_CACHE_SETTINGS,
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark)),
        }
        with _setup_lock, default_settings(self.spark, settings):
            query = writer.option(
                "checkpointLocation", f"{self.checkpoint}/query"
            ).start()
        try:
            while not query.awaitTermination(_PROGRESS_POLL_SECONDS):
                if completed_batches := self._report_progress(query):
                    self._tick(completed_batches[-1])
            self._report_progress(query)
        finally:
            query.stop()

    def _tick(self, last_progress: StreamingQueryProgress | None) -> None:
        """Send a clock signal to a live job. Each one triggers a batch, so the watermark advances on idle input."""
        if self.mode is not Mode.LIVE or not self._has_clock:
            return
        watermark = "-Infinity"
        if last_progress is not None and self._read_all_there_was(last_progress):
            batch_start = int(
                datetime.fromisoformat(last_progress.timestamp).timestamp()
            )
            watermark = str(min(batch_start - self._max_lag_seconds, self.clock_end))
        self._ticks.append(f"tick-{uuid.uuid4().hex}")
        self._signal_writer.write_file_once(self._ticks[-1], watermark)
        if len(self._ticks) > _RETAINED_TICKS:
            self._signal_writer.discard_if_own(self._ticks.popleft())

    def _read_all_there_was(self, progress: StreamingQueryProgress) -> bool:
        data_sources = (
            source
            for source in progress.sources
            if not source.description.endswith("/clock_signals]")
        )
        caught_up = (
            source.endOffset in (source.startOffset, source.latestOffset)
            for source in data_sources
        )
        # A run's first batch may be a retry with stale offsets, so it does not prove that the job has caught up.
        return self._batches_run > 1 and (not self._has_rate_limit or all(caught_up))

    def _report_progress(self, query: StreamingQuery) -> list[StreamingQueryProgress]:
        """Log and record metrics for the batches completed since the last call, and return their progress."""
        completed_batches = []
        for progress in query.recentProgress:
            if (
                progress.batchId <= self._last_reported_batch
                or "addBatch" not in progress.durationMs
            ):
                continue
            self._last_reported_batch = progress.batchId
            self._batches_run += 1
            completed_batches.append(progress)
            for metrics in progress.observedMetrics.values():
                self.report.update(metrics.asDict())
            throughput = progress.numInputRows, progress.processedRowsPerSecond
            log.info(
                "batch %d: %d rows, %.0f per second; so far %s",
                progress.batchId,
                *throughput,
                dict(self.report),
            )
        return completed_batches


class Replay(StreamJob):
    """Reprocesses all records from the beginning, using scratch folders for the checkpoint and outputs.

    Large tables are read in batches of bounded size. A table's files are not necessarily in log order,
    so a job that relies on that order for correctness or state eviction should set ``at_once`` to read
    them in a single batch. With ``clock_until``, results that are not due by that time stay open.
    """

    def __init__(
        self,
        spark: SparkSession,
        at_once: bool = False,
        clock_until: datetime | None = None,
    ) -> None:
        mode = Mode.DRAIN if clock_until is None else Mode.CATCH_UP
        super().__init__(
            spark,
            files.create_scratch_folder(spark, "checkpoint"),
            mode,
            clock_until=clock_until,
        )
        self._at_once = at_once

    def read(self, source: Source, schema: str, spread: bool = False) -> DataFrame:
        if isinstance(source, Folder) and not self._at_once:
            source = source.in_batches_of(
                self.spark, get_parallelism(self.spark) * _REPLAY_BYTES_PER_TASK
            )
        return super().read(source, schema, spread)


class _ScratchFolder(Folder):
    """A folder that reads as an empty DataFrame if the job wrote no output."""

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        files.make_folder(spark, self.path)
        return super().read(spark, schema)


def create_scratch_output(spark: SparkSession) -> Folder:
    """Create a temporary output folder that lasts for the lifetime of the Spark application."""
    return _ScratchFolder(f"{files.create_scratch_folder(spark, 'output')}/rows")
