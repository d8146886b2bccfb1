"""Compute request start times when each topic partition sends in log order under a concurrency limit.

A start time depends on earlier requests, but only back to the last idle point, when nothing was in flight.
Idle points are found with running aggregates, and the busy periods between them are simulated independently.
"""

import heapq
from collections.abc import Iterator
from math import ceil, inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from trunkwatch.operators.materialize import materialize
from trunkwatch.operators.models import RequestLimits
from trunkwatch.operators.ordered import OrderedRows
from trunkwatch.session import get_parallelism

REQUEST_KEY = ["topic_partition", "record_id"]


def _order_by_record_id(requests: DataFrame) -> OrderedRows:
    return OrderedRows(requests, ["topic_partition"], [col("record_id")])


def with_busy_period(requests: DataFrame, limits: RequestLimits) -> DataFrame:
    """Add a busy period ID, ``stretch``, that increments when all earlier requests in the partition must have ended.

    Even if every request times out, ``max_in_flight`` of them complete per timeout interval. No request therefore
    starts later than it would if requests were admitted one at a time at that rate. This bound is a running maximum.
    """
    timeout_us = limits.timeout_ms * 1000
    interval_us = ceil(timeout_us / limits.max_in_flight)
    ready_us = col("ready_us")
    row_num = col("_turn")
    numbered = materialize(
        _order_by_record_id(requests).with_running_sums(_turn=lit(1))
    )
    with_origin = materialize(
        _order_by_record_id(numbered).with_max_before(
            _origin=ready_us - row_num * interval_us
        )
    )
    is_idle = ready_us >= col("_origin") + (row_num - 1) * interval_us + timeout_us
    return (
        _order_by_record_id(with_origin)
        .with_running_sums(stretch=when(is_idle, 1).otherwise(0))
        .drop("_turn", "_origin")
    )


def compute_start_times(requests: DataFrame, limits: RequestLimits) -> DataFrame:
    """Return ``REQUEST_KEY`` and ``started_us`` for each request, given its ``ready_us`` and ``duration_us``.

    Times are in microseconds, and durations must not exceed the timeout. Each task streams through its busy
    periods and keeps only the latest ``max_in_flight`` end times in memory, regardless of period length.
    """
    max_in_flight = limits.max_in_flight

    def simulate_admission(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_partition = None
        start = -inf
        end_heap = []
        for batch in batches:
            start_times = []
            columns = (
                batch[name].to_numpy().tolist()
                for name in ("topic_partition", "ready_us", "duration_us")
            )
            for partition, ready_us, duration_us in zip(*columns, strict=True):
                if partition != current_partition:
                    current_partition = partition
                    start = -inf
                    end_heap = []
                start = max(
                    start,
                    ready_us,
                    (
                        heapq.heappop(end_heap)
                        if len(end_heap) == max_in_flight
                        else ready_us
                    ),
                )
                heapq.heappush(end_heap, start + duration_us)
                start_times.append(start)
            yield batch.select(REQUEST_KEY).append_column(
                "started_us", pa.array(start_times, pa.int64())
            )

    return (
        with_busy_period(
            requests.select(*REQUEST_KEY, "ready_us", "duration_us"), limits
        )
        .repartition(
            get_parallelism(requests.sparkSession), "topic_partition", "stretch"
        )
        .sortWithinPartitions(*REQUEST_KEY)
        .mapInArrow(
            simulate_admission,
            "topic_partition int, record_id bigint, started_us bigint",
        )
    )
