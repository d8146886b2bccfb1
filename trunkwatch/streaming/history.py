"""Spike detector state that persists across micro-batches."""

from pyspark.sql import DataFrame

from trunkwatch.operators import spikes
from trunkwatch.sources.endpoints import Source
from trunkwatch.streaming.job import StreamJob


class RollingHistoryScorer:
    """Scores closed windows with the batch detector, persisting each prefix's history across micro-batches.

    The history is a regular snapshot table, so a snapshot built from stored calls can be passed as ``warm_start``.
    """

    def __init__(
        self, job: StreamJob, rule: spikes.SpikeRule, warm_start: Source | None = None
    ) -> None:
        self._rule = rule
        self._snapshots = job.state("history", spikes.SNAPSHOT_SCHEMA)
        if warm_start is not None and self._snapshots.latest_version() < 0:
            self._snapshots.commit(
                -1, warm_start.read(job.spark, spikes.SNAPSHOT_SCHEMA)
            )

    def score(self, closed_counts_df: DataFrame, batch_id: int) -> DataFrame:
        """Score the windows closed by this micro-batch and commit the updated history snapshot."""
        windows_df = spikes.resume_from_snapshot(
            self._snapshots.read(before=batch_id), closed_counts_df, self._rule
        )
        self._snapshots.commit(batch_id, spikes.build_snapshot(windows_df, self._rule))
        return (
            spikes.score_rolling(windows_df, rule=self._rule)
            .filter("is_new")
            .drop("is_new")
        )
