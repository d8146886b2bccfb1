"""Event-time sessionization of records that may arrive out of order, up to a maximum delay."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from trunkwatch.functions import clock
from trunkwatch.streaming.backlog import PendingRowBuffer
from trunkwatch.streaming.job import StreamJob
from trunkwatch.streaming.progress import Step


class Sessionizer:
    """Groups a key's records at most ``gap_seconds`` apart into sessions, dropping any over ``max_delay_seconds`` late.

    Records in the same ``gap_seconds`` time bucket always share a session, so they are pre-aggregated to one row
    per bucket before the shuffle. The work per key then scales with how long it is active, not its record count.
    """

    def __init__(
        self, job: StreamJob, key: str, gap_seconds: int, max_delay_seconds: int
    ) -> None:
        self._key = key
        self._gap_seconds = gap_seconds
        self._max_delay_seconds = max_delay_seconds
        self._slots = PendingRowBuffer(
            job, "session_parts", due=self._complete_at(col("session_start"))
        )
        schema = f"{key} string, session_start timestamp, session_end timestamp, calls bigint"
        self._open = job.state("open_sessions", schema)

    def advance(self, records: DataFrame, step: Step) -> DataFrame | None:
        """Add a micro-batch to the session state and return the sessions that can no longer be extended, if any."""
        on_time = records.filter(
            col("arrived_at") <= clock.add_seconds("record_ts", self._max_delay_seconds)
        )
        event_time = col("record_ts")
        record_sessions = on_time.withColumns(
            {"session_start": event_time, "session_end": event_time, "calls": lit(1)}
        )
        buckets = self._slots.release(
            self._merged(
                record_sessions, clock.window_index(event_time, self._gap_seconds)
            ),
            step,
        )
        if step.now == step.before:
            return None
        partial_sessions = self._open.read(before=step.batch_id)
        if buckets is not None:
            partial_sessions = partial_sessions.unionByName(buckets)

        window_spec = Window.partitionBy(self._key).orderBy("session_start")
        expires_at = clock.add_seconds("session_end", self._gap_seconds)
        previous_expiry = F.max(expires_at).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        partial_sessions = partial_sessions.withColumn(
            "is_first", col("session_start") > previous_expiry
        )
        sessions = self._merged(
            partial_sessions, count_if("is_first").over(window_spec)
        )
        is_closed = self._complete_at(expires_at) <= step.now
        if not step.is_whole_stream:
            self._open.commit(step.batch_id, sessions.filter(~is_closed))
        return sessions.filter(is_closed)

    def _complete_at(self, event_time: Column) -> Column:
        """Return the epoch second by which all records in the time bucket containing ``event_time`` have arrived."""
        return (
            clock.window_index(event_time, self._gap_seconds) + 1
        ) * self._gap_seconds + self._max_delay_seconds

    def _merged(self, partial_sessions: DataFrame, group_id: Column) -> DataFrame:
        grouped = partial_sessions.withColumn("number", group_id).groupBy(
            self._key, "number"
        )
        start = F.min("session_start").alias("session_start")
        end = F.max("session_end").alias("session_end")
        return grouped.agg(start, end, F.sum("calls").alias("calls")).drop("number")
