"""An append-only, merge-on-read table for streams where every batch updates keys across the whole key space."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trunkwatch.sources import files
from trunkwatch.streaming.merge import CombineFn

_COMPACTION_FAN_IN = 8


class _LogSegment(NamedTuple):
    last: int
    first: int
    level: int

    @property
    def name(self) -> str:
        return "changes_{}_{}_{}".format(*self)


class ChangeLog:
    """A log in which each micro-batch appends one segment of changes, and segments are merged on read.

    ``combine`` aggregates rows matching ``schema`` to one row per key and must be order-independent. Eight
    segments of one level are compacted into one segment of the next, so both the segment count and write
    amplification grow logarithmically with the number of batches. A log belongs to a single checkpoint.
    """

    def __init__(self, path: str, schema: str, combine: CombineFn) -> None:
        self._path = path
        self._schema = schema
        self._combine = combine
        self._writer: files.AtomicFolderWriter | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current state of the table, with one row per key."""
        return self._combine(self.changes(spark))

    def changes(self, spark: SparkSession, before: float = float("inf")) -> DataFrame:
        """Return the uncombined changes of all batches, or of those with a batch ID below ``before``."""
        return self._rows(spark, self._current(self._pieces(spark), before))

    def written_by(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return the changes of the most recently merged batch, including any earlier changes it compacted."""
        return self._rows(
            spark,
            [segment for segment in self._pieces(spark) if segment.last == batch_id],
        )

    def merge(self, rows: DataFrame, batch_id: int, as_is: bool = False) -> None:
        """Append a micro-batch idempotently. With ``as_is``, combining its rows is deferred until compaction."""
        spark = rows.sparkSession
        files.claim_folder_for_stream(spark, self._path)
        stored_segments = self._pieces(spark)
        if stored_segments and stored_segments[0].last >= batch_id:
            return
        active_segments, num_compacted, level = (
            self._current(stored_segments, batch_id),
            0,
            0,
        )
        while [
            segment.level
            for segment in active_segments[
                num_compacted : num_compacted + _COMPACTION_FAN_IN - 1
            ]
        ] == [level] * (_COMPACTION_FAN_IN - 1):
            num_compacted, level = num_compacted + _COMPACTION_FAN_IN - 1, level + 1
        segment = _LogSegment(
            batch_id,
            active_segments[num_compacted - 1].first if num_compacted else batch_id,
            level,
        )
        if num_compacted or not as_is:
            rows = self._combine(
                rows.unionByName(self._rows(spark, active_segments[:num_compacted]))
            )
        self._writer = self._writer or files.AtomicFolderWriter(spark, self._path)
        self._writer.write_once(segment.name, rows.write.format("parquet"))
        # Retain compacted segments for one more batch, for concurrent readers and in case that batch is replayed.
        for outdated_segment in set(stored_segments) - set(active_segments):
            self._writer.discard_if_own(outdated_segment.name)

    def _pieces(self, spark: SparkSession) -> list[_LogSegment]:
        paths = files.glob(spark, f"{self._path}/changes_*")
        return sorted(
            (_LogSegment(*map(int, path.split("_")[-3:])) for path in paths),
            reverse=True,
        )

    @staticmethod
    def _current(
        segments_newest_first: list[_LogSegment], before: float
    ) -> list[_LogSegment]:
        active_segments = []
        for segment in segments_newest_first:
            if segment.last < before:
                active_segments.append(segment)
                before = segment.first
        return active_segments

    def _rows(self, spark: SparkSession, segments: list[_LogSegment]) -> DataFrame:
        return spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{segment.name}" for segment in segments)
        )
