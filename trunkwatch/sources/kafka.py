"""Kafka source and sink. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    current_timestamp,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    shiftleft,
)
from pyspark.sql.streaming import DataStreamWriter

from trunkwatch.functions import alerts
from trunkwatch.operators.call_records import parse_calls
from trunkwatch.session import get_parallelism
from trunkwatch.sources.endpoints import (
    STARTING_OFFSETS,
    to_message_column,
    column_names,
    require_one_of,
)
from trunkwatch.sources.tables import ALERT_FEED, CALL_EVENTS, NOTE_MESSAGES, SIP_RAW

_MAX_RECORDS_PER_TASK = 500_000


def _decode_records(records_df: DataFrame, schema: str, topic: str) -> DataFrame:
    """Decode raw records into the columns of ``schema``.

    If the payload has to be parsed, malformed records are dropped and counted in the ``undecodable`` metric.
    """
    if schema in (SIP_RAW.schema, NOTE_MESSAGES.schema):
        return records_df
    if schema == CALL_EVENTS.schema:
        decoded_df, is_readable = parse_calls(records_df), col("readable")
    else:
        payload = col("payload")
        parsed_payload = (
            alerts.parse_alert_message(payload)
            if schema == ALERT_FEED.schema
            else from_json(payload, schema)
        )
        decoded_df = records_df.select(inline(array(parsed_payload)))
        is_readable = reduce(
            or_, (col(name).isNotNull() for name in decoded_df.columns)
        )
    return decoded_df.observe(
        f"decoding {topic}", count_if(~is_readable).alias("undecodable")
    ).filter(is_readable)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic used as a source or sink. Writes have the connector's at-least-once semantics.

    ``arrival`` selects the source of ``arrived_at``: ``broker`` for the broker timestamp, which is
    stable across replays, or ``clock`` for processing time. ``max_per_batch`` limits the records per
    micro-batch, and ``options`` are passed to the connector unchanged.
    """

    servers: str
    topic: str
    start: str = "earliest"
    arrival: str = "broker"
    max_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        require_one_of("start", self.start, STARTING_OFFSETS)
        require_one_of("arrival", self.arrival, ("broker", "clock"))

    def reader_options(self, min_partitions: int = 1) -> dict[str, str]:
        """Return the connector's read options. High-volume partitions are split across multiple tasks."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.start,
            "minPartitions": str(min_partitions),
            "maxRecordsPerPartition": str(_MAX_RECORDS_PER_TASK),
        }
        if self.max_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_per_batch)
        return {**options, **self.options}

    def writer_options(self) -> dict[str, str]:
        """Return the connector's write options: acks from all replicas, and idempotence so retries preserve order."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }

    def to_rows(self, records_df: DataFrame, schema: str) -> DataFrame:
        """Convert Kafka records to the given table schema.

        ``record_id`` packs the offset into the high bits and the partition number into the low bits,
        so it is unique within the topic and increases within a partition.
        """
        raw_df = records_df.select(
            (shiftleft("offset", 16) + col("partition")).alias("record_id"),
            col("partition").alias("topic_partition"),
            col("timestamp").alias("record_ts"),
            (
                current_timestamp() if self.arrival == "clock" else col("timestamp")
            ).alias("arrived_at"),
            make_valid_utf8(col("key").cast("string")).alias("record_key"),
            make_valid_utf8(col("value").cast("string")).alias("payload"),
        )
        return _decode_records(raw_df, schema, self.topic).select(column_names(schema))

    @staticmethod
    def to_records(
        df: DataFrame, value: str | None = None, key: str | None = None
    ) -> DataFrame:
        """Serialize rows to the UTF-8 ``key`` and ``value`` columns that the connector expects."""
        return df.select(
            (col(key) if key else lit(None)).cast("string").alias("key"),
            to_message_column(value),
        )

    def read(self, spark: SparkSession, schema: str, spread: bool = False) -> DataFrame:
        options = self.reader_options(get_parallelism(spark) if spread else 1)
        return self.to_rows(
            spark.read.format("kafka").options(**options).load(), schema
        )

    def stream(
        self, spark: SparkSession, schema: str, checkpoint: str, spread: bool = False
    ) -> DataFrame:
        options = self.reader_options(get_parallelism(spark) if spread else 1)
        return self.to_rows(
            spark.readStream.format("kafka").options(**options).load(), schema
        )

    def write(
        self, df: DataFrame, value: str | None = None, key: str | None = None
    ) -> None:
        self.to_records(df, value, key).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def write_batch(
        self, df: DataFrame, batch_id: int, value: str | None = None
    ) -> bool:
        self.write(df, value)
        return True

    def stream_writer(
        self, df: DataFrame, value: str | None = None
    ) -> DataStreamWriter:
        return (
            self.to_records(df, value)
            .writeStream.format("kafka")
            .options(**self.writer_options())
        )
