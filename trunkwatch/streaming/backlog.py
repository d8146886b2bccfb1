"""Buffering of rows in the checkpoint folder until the watermark passes them."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trunkwatch.sources import files
from trunkwatch.streaming.job import StreamJob
from trunkwatch.streaming.progress import Step


class PendingRowBuffer:
    """Buffers each row until the watermark is ``lookback_seconds`` past its ``due`` time, in epoch seconds.

    This lets a job process completed time ranges with regular batch joins and windows, including hot key
    handling. Each row is written once, and only if a later batch needs it, so a stalled partition only
    costs storage.
    """

    def __init__(
        self, job: StreamJob, name: str, due: Column, lookback_seconds: int = 0
    ) -> None:
        self._job = job
        self._name = name
        self._path = f"{job.checkpoint}/backlog/{name}"
        self._writer = files.AtomicFolderWriter(job.spark, self._path)
        self._due = due
        self._lookback_seconds = lookback_seconds

    def remember(self, df: DataFrame, step: Step) -> DataFrame:
        """Buffer ``df`` and return rows from earlier batches, including all not yet due at the previous watermark."""
        self._store(df, step)
        return df.sparkSession.read.schema(df.schema).parquet(
            *self._pieces(step, until=math.inf)
        )

    def release(self, df: DataFrame, step: Step) -> DataFrame | None:
        """Buffer ``df`` and return the rows due in this step or its lookback period, or None if none can be due.

        Input rows due at or before the previous watermark are late and go to the job's late output.
        """
        if step.is_whole_stream:
            return df
        if step.before > -math.inf:
            self._job.set_aside(
                df.filter(self._due <= step.before), self._name, step.batch_id
            )
        on_time_df = df.filter(self._due > step.before)
        min_due = self._store(on_time_df, step)
        segment_paths = self._pieces(step, until=step.now)
        if step.now == step.before or not (segment_paths or min_due <= step.now):
            return None
        combined_df = on_time_df.unionByName(
            df.sparkSession.read.schema(df.schema).parquet(*segment_paths)
        )
        return combined_df.filter(
            (self._due > step.before - self._lookback_seconds) & (self._due <= step.now)
        )

    def _store(self, df: DataFrame, step: Step) -> float:
        """Write the rows later batches need as one segment, named by due time range. Return the earliest due time."""
        if step.now == math.inf:
            return -math.inf
        retention_cutoff = step.now - self._lookback_seconds
        min_due, max_due = df.agg(F.min(self._due), F.max(self._due)).first()
        if min_due is None:
            return math.inf
        if max_due > retention_cutoff:
            retained_df = df.filter(self._due > retention_cutoff)
            self._writer.write_once(
                f"{step.batch_id}_{min_due}_{max_due}",
                retained_df.write.format("parquet"),
            )
        return min_due

    def _pieces(self, step: Step, until: float) -> list[str]:
        """Return the paths of earlier batches' unexpired segments that start by ``until``, and clean up expired ones."""
        segment_paths = []
        for path in files.glob(self._job.spark, f"{self._path}/[0-9]*"):
            name = path.rpartition("/")[2]
            batch_id, min_due, max_due = map(int, name.split("_"))
            if max_due <= step.before - self._lookback_seconds:
                self._writer.discard_if_own(name)
            elif batch_id < step.batch_id and min_due <= until:
                segment_paths.append(path)
        return segment_paths
