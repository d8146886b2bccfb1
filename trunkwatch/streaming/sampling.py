"""Per-partition sequence numbering and systematic (every n-th record) sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trunkwatch.operators.ordered import MIN_ID_SENTINEL, OrderedRows
from trunkwatch.streaming.job import StreamJob


class SequenceNumberAssigner:
    """Assigns 1-based sequence numbers per topic partition, continuing across batches and restarts.

    Within a micro-batch, records are sorted by the integer columns in ``first_by`` and then in log order.
    """

    def __init__(self, job: StreamJob, first_by: Sequence[str] = ()) -> None:
        self._order = [*first_by, "record_id"]
        self._counts = job.state(
            "partition_counts", "topic_partition int, records bigint"
        )

    def number(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Return the micro-batch's records with their sequence number in a ``position`` column."""
        # Seed each partition's running sum with a sentinel row that sorts first and holds the previous count.
        previous_counts = self._counts.read(before=batch_id).withColumns(
            dict.fromkeys(self._order, lit(MIN_ID_SENTINEL))
        )
        combined = records.withColumn("records", lit(1)).unionByName(
            previous_counts, allowMissingColumns=True
        )
        self._counts.commit(
            batch_id,
            combined.groupBy("topic_partition").agg(F.sum("records").alias("records")),
        )
        ordered_rows = OrderedRows(
            combined, ["topic_partition"], [col(name) for name in self._order]
        )
        numbered = ordered_rows.with_running_sums(position=col("records")).drop(
            "records"
        )
        return numbered.filter(col("record_id") != MIN_ID_SENTINEL)


class EveryNthSampler:
    """Keeps every n-th record of each partition, in log order."""

    def __init__(self, job: StreamJob, n: int) -> None:
        self._n = n
        self._positions = SequenceNumberAssigner(job)

    def sample(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Return the micro-batch's records whose ``position`` is a multiple of n."""
        return self._positions.number(records, batch_id).filter(
            col("position") % self._n == 0
        )
