"""Incremental upserts from a stream into a stored table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from trunkwatch.operators.materialize import cached
from trunkwatch.sources import files
from trunkwatch.sources.versioned import VersionedTable

DEFAULT_NUM_BUCKETS = 256

CombineFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MergedTable:
    """A table with one row per key, into which micro-batches are upserted.

    ``combine`` aggregates rows of the table's ``schema`` to one per key. It must be order-independent
    so that batches can arrive in any order and size. ``partition`` derives the partition value from a
    row's key, and a batch rewrites only the affected partitions. A table belongs to a single
    checkpoint, whose batch IDs are used as table versions.
    """

    path: str
    schema: str
    combine: CombineFn
    partition_name: str
    partition: Column

    @classmethod
    def bucketed(
        cls,
        path: str,
        schema: str,
        combine: CombineFn,
        bucket_key: Column,
        num_buckets: int,
    ) -> "MergedTable":
        """Define a table partitioned by ``bucket_key`` modulo ``num_buckets``. Reopening with another count fails."""
        return cls(
            path,
            schema,
            combine,
            f"bucket_of_{num_buckets}",
            pmod(bucket_key, lit(num_buckets)),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest version of the table."""
        return self._versions(spark).read()

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, skipping it if it has already been committed."""
        files.claim_folder_for_stream(rows.sparkSession, self.path)
        table = self._versions(rows.sparkSession)
        if batch_id <= table.latest_version():
            return
        with cached(self.combine(rows)) as updates:
            affected_partitions = [
                row[0] for row in updates.select(self.partition).distinct().collect()
            ]
            merged = self.combine(updates.unionByName(table.read(affected_partitions)))
            merged = merged.withColumn(self.partition_name, self.partition)
            # Rebalance to avoid writing one small file per task in every partition.
            table.commit(
                batch_id,
                (
                    merged.hint("rebalance", self.partition_name)
                    if len(affected_partitions) > 2
                    else merged
                ),
            )

    def _versions(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, self.path, self.schema, self.partition_name)
