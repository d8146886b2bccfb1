"""Event-time window counts with lateness evaluated per topic partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    inline,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from trunkwatch.operators import lateness
from trunkwatch.operators.hot_keys import collection_literal
from trunkwatch.operators.materialize import materialize_with_metrics
from trunkwatch.operators.ordered import MIN_ID_SENTINEL
from trunkwatch.streaming.backlog import PendingRowBuffer
from trunkwatch.streaming.job import StreamJob
from trunkwatch.streaming.progress import Step


class PartitionWindowCounter:
    """Counts records per ``country_prefix`` and ``record_ts`` window, excluding late records.

    The watermark must track ``record_ts``. A window closes once every partition is past its end by the
    allowed lateness, since any further record in it would then be late. Records with a null prefix only
    advance their partition's high-water mark.
    """

    def __init__(
        self, job: StreamJob, window_seconds: int, allowed_lateness_seconds: int
    ) -> None:
        self._job = job
        self._window_seconds = window_seconds
        self._allowance_seconds = allowed_lateness_seconds
        close_time = (
            unix_seconds("window_start") + window_seconds + allowed_lateness_seconds
        )
        self._open = PendingRowBuffer(job, "window_counts", close_time)

    def advance(self, records: DataFrame, step: Step) -> DataFrame | None:
        """Add a micro-batch to the counts and return ``calls`` for the windows that close in this step, if any."""
        group_keys = ["country_prefix", "window_start"]
        is_late = col("is_late")
        counts = (
            lateness.flag_late_records(
                self._after_marks(records, step),
                self._window_seconds,
                [self._allowance_seconds],
            )
            .filter(col("country_prefix").isNotNull())
            .groupBy(group_keys)
            .agg(count_if(~is_late).alias("calls"), count_if(is_late).alias("late"))
        )
        counts, metrics = materialize_with_metrics(counts, late_calls=F.sum("late"))
        self._job.report.update(metrics)
        partial_counts = self._open.release(
            counts.filter(col("calls") > 0).drop("late"), step
        )
        return (
            None
            if partial_counts is None
            else partial_counts.groupBy(group_keys).agg(F.sum("calls").alias("calls"))
        )

    @staticmethod
    def _after_marks(records: DataFrame, step: Step) -> DataFrame:
        """Add one sentinel row per partition that sorts first and carries the high-water mark of earlier batches."""
        if not step.marks:
            return records
        marks = [
            {"topic_partition": partition, "seconds": seconds}
            for partition, seconds in step.marks.items()
        ]
        exploded_marks = inline(
            collection_literal(
                marks, "array<struct<topic_partition:int,seconds:bigint>>"
            )
        )
        sentinel_columns = {
            "record_id": lit(MIN_ID_SENTINEL),
            "record_ts": timestamp_seconds("seconds"),
        }
        sentinels = (
            records.sparkSession.range(1)
            .select(exploded_marks)
            .withColumns(sentinel_columns)
            .drop("seconds")
        )
        return records.unionByName(sentinels, allowMissingColumns=True)
