"""Tumbling and sliding window counts by arrival time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_seconds, window

from trunkwatch.streaming.backlog import PendingRowBuffer
from trunkwatch.streaming.job import StreamJob
from trunkwatch.streaming.progress import Step


class ArrivalWindowCounter:
    """Counts ``calls`` per key and ``arrived_at`` window, emitting each window once when it closes.

    Arrival time behaves like processing time but produces the same windows on replay. Counts are
    pre-aggregated before the shuffle, so a hot key costs one row per window and batch like any other key.
    """

    def __init__(
        self,
        job: StreamJob,
        keys: Sequence[str],
        window_seconds: int,
        slide_seconds: int | None = None,
    ) -> None:
        self._keys = list(keys)
        self._window = window(
            "arrived_at",
            f"{window_seconds} seconds",
            f"{slide_seconds or window_seconds} seconds",
        )
        self._open = PendingRowBuffer(
            job, "window_counts", due=unix_seconds("window_end")
        )

    def advance(self, calls: DataFrame, step: Step) -> DataFrame | None:
        """Add a micro-batch to the counts and return the windows that close in this step, if any."""
        group_keys = [*self._keys, "window_start", "window_end"]
        windowed = (
            calls.select(*self._keys, self._window)
            .select(*self._keys, "window.*")
            .toDF(*group_keys)
        )
        partial_counts = self._open.release(
            windowed.groupBy(group_keys).agg(count("*").alias("calls")), step
        )
        return (
            None
            if partial_counts is None
            else partial_counts.groupBy(group_keys).agg(F.sum("calls").alias("calls"))
        )
