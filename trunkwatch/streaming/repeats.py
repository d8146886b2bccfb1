"""Streaming deduplication of records by key within a time gap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros, unix_seconds

from trunkwatch.functions import clock
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.ordered import MIN_ID_SENTINEL, OrderedRows
from trunkwatch.streaming.backlog import PendingRowBuffer
from trunkwatch.streaming.job import StreamJob
from trunkwatch.streaming.progress import Step


class StreamDeduplicator:
    """Drops a record if the previous one with the same key, kept or not, arrived at most ``gap_seconds`` earlier.

    ``dropDuplicatesWithinWatermark`` would keep an arbitrary duplicate and evict keys at batch
    boundaries. This class buffers each record until no partition can deliver an earlier one, so the
    first occurrence is kept, and keys are retained only for the length of the gap.
    """

    def __init__(self, job: StreamJob, key: str, gap_seconds: int) -> None:
        self._key = key
        self._gap_seconds = gap_seconds
        self._due = unix_seconds("arrived_at") + 1
        self._waiting = PendingRowBuffer(
            job, "records", self._due, lookback_seconds=gap_seconds
        )

    def first_copies(self, records: DataFrame, step: Step) -> DataFrame | None:
        """Return the deduplicated records finalized by this step, if any. Those with a null or empty key are kept."""
        released = self._waiting.release(records, step)
        if released is None:
            return None
        keyed_records = released.filter(col(self._key) != "").select(
            self._key, "arrived_at", "record_id"
        )
        ordered_rows = OrderedRows(
            keyed_records, [self._key], [unix_micros("arrived_at"), col("record_id")]
        )
        with_last_seen = ordered_rows.with_max_before(last_seen=col("arrived_at"))
        duplicates = with_last_seen.filter(
            col("arrived_at") <= clock.add_seconds("last_seen", self._gap_seconds)
        )
        finalized = released.filter(self._due > step.before)
        return SkewSafeLookup(duplicates.select("record_id"), ["record_id"]).join(
            finalized, spread_by="record_id", how="anti"
        )
