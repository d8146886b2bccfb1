"""Topic-wide watermark tracking based on the slowest partition.

Spark's watermark follows the fastest partition and drops late data from the others, so its results
depend on micro-batch boundaries. This module tracks a separate high-water mark for each partition.
"""

import json
import logging
import math
from collections.abc import Callable, Collection
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from trunkwatch.operators.materialize import cached
from trunkwatch.sources import files
from trunkwatch.streaming.job import CLOCK_COLUMN, Mode, Report, StreamJob

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """The watermark update for one micro-batch. After this batch, all records earlier than ``now`` have been seen.

    ``before`` is the previous watermark, and ``marks`` holds each partition's high-water mark as of
    the previous batch. All times are in epoch seconds.
    """

    batch_id: int
    before: float
    now: float
    marks: dict[int, int]

    @property
    def is_whole_stream(self) -> bool:
        """Whether this micro-batch is both the first and the last of the stream."""
        return self.batch_id == 0 and self.now == math.inf


class WatermarkTracker:
    """Runs a job with a watermark derived from each record's ``time_column`` and ``topic_partition``.

    Pass in all records and filter them afterwards. An unseen partition may hold records of any age, so the
    high-water marks apply only once the job's ``partitions`` and those in ``also_awaited`` have all been seen.
    The job's clock always applies: it advances when a live source has caught up and is infinite in a drain.
    """

    def __init__(
        self,
        job: StreamJob,
        time_column: str = "arrived_at",
        disorder_seconds: float | None = None,
        also_awaited: Collection[int] = (),
    ) -> None:
        self._job = job
        self._time = time_column
        self._disorder_seconds = (
            job.max_disorder_seconds if disorder_seconds is None else disorder_seconds
        )
        self._also_awaited = set(also_awaited)
        self._path = f"{job.checkpoint}/progress"
        self._writer = files.AtomicFolderWriter(job.spark, self._path)

    def for_each_step(
        self,
        records: DataFrame,
        handler: Callable[[DataFrame, Step], None],
        hold: Callable[[DataFrame], AbstractContextManager[DataFrame]] = cached,
    ) -> Report:
        """Run the job, passing each micro-batch and its watermark step to ``handler``, which must be idempotent."""
        if (
            self._job.partitions is None
            and self._job.mode is Mode.CATCH_UP
            and self._job.clock_end == math.inf
        ):
            log.warning(
                "without the number of partitions, open results wait for the clock or a drain"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with hold(batch_df) as cached_df:
                handler(
                    cached_df.filter(col(CLOCK_COLUMN).isNull()).drop(CLOCK_COLUMN),
                    self._advance(cached_df, batch_id),
                )

        return self._job.for_each_batch(self._job.with_clock(records), process_batch)

    def _after(self, batch_id: int) -> tuple[float, dict[int, int]]:
        if batch_id < 0:
            return -math.inf, {}
        watermark, marks = json.loads(
            files.read_text(self._job.spark, f"{self._path}/{batch_id}")
        )
        return watermark, dict(marks)

    def _slowest(self, marks: dict[int, int]) -> float:
        expected_count = self._job.partitions
        seen = marks.keys()
        if (
            expected_count is None
            or len(seen - self._also_awaited) < expected_count
            or not self._also_awaited <= seen
        ):
            return -math.inf
        return min(marks.values(), default=-math.inf) - self._disorder_seconds

    def _advance(self, batch_df: DataFrame, batch_id: int) -> Step:
        previous_watermark, previous_marks = self._after(batch_id - 1)
        watermark = previous_watermark
        marks = dict(previous_marks)
        max_times = batch_df.groupBy("topic_partition").agg(
            F.max(unix_seconds(self._time)), F.max(CLOCK_COLUMN)
        )
        for partition, max_time, clock_time in max_times.collect():
            if clock_time is not None:
                watermark = max(watermark, clock_time)
            if max_time is not None:
                marks[partition] = max(max_time, marks.get(partition, max_time))
        state = max(watermark, self._slowest(marks)), list(marks.items())
        self._writer.write_file_once(str(batch_id), json.dumps(state))
        self._writer.discard_if_own(str(batch_id - 2))
        # Read back the stored watermark so that a retry matches the first attempt even if the settings changed.
        return Step(
            batch_id, previous_watermark, self._after(batch_id)[0], previous_marks
        )
