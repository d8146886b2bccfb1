"""Source and sink interfaces for jobs. Folders and Kafka topics are interchangeable.

A table folder stores every column of the input. A topic or text folder stores one string per row:
the column specified by ``value``, or the whole row serialized as JSON if none is specified.
"""

from dataclasses import dataclass, replace
from itertools import accumulate, islice
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, timestamp_millis, to_json
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from trunkwatch.session import get_parallelism
from trunkwatch.sources import files

STARTING_OFFSETS = ("earliest", "latest")
# Copied files may keep an old modification time, and by default Spark skips files a week older than the newest.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# At or above this many bytes or files per task, a scan already has enough splits and is not repartitioned.
_SUFFICIENT_BYTES_PER_TASK = 16 * 2**20
_SUFFICIENT_FILES_PER_TASK = 2
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class Source(Protocol):
    """An input with a known schema that supports batch and streaming reads.

    Set ``spread`` when rows are far more expensive to process than to read, such as when parsing text.
    The source then distributes the rows across all cores, even if it has few files or partitions.
    """

    max_per_batch: int | None

    def read(self, spark: SparkSession, schema: str, spread: bool = False) -> DataFrame:
        """Read all currently available rows as a batch DataFrame."""

    def stream(
        self, spark: SparkSession, schema: str, checkpoint: str, spread: bool = False
    ) -> DataFrame:
        """Return a streaming DataFrame for the job whose checkpoint location is ``checkpoint``."""


class Sink(Protocol):
    """A destination for the output of a batch job, a micro-batch or a stream."""

    def write(
        self, df: DataFrame, value: str | None = None, key: str | None = None
    ) -> None:
        """Write the result of a batch job."""

    def write_batch(
        self, df: DataFrame, batch_id: int, value: str | None = None
    ) -> bool:
        """Write one micro-batch. Return False if it was skipped as a replay after a failure."""

    def stream_writer(
        self, df: DataFrame, value: str | None = None
    ) -> DataStreamWriter:
        """Return a writer that appends the stream to this sink."""


def require_one_of(name: str, value: str, allowed: tuple[str, ...]) -> None:
    """Raise ``ValueError`` if the setting is not one of the allowed values."""
    if value not in allowed:
        raise ValueError(f"{name} must be one of {', '.join(allowed)}, not {value!r}")


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema, in order."""
    return StructType.fromDDL(schema).names


def to_message_column(value: str | None) -> Column:
    """Return the message value: the named column, or the whole row as JSON if no column is named."""
    row_json = to_json(struct("*"), _JSON_OPTIONS)
    return (col(value) if value else row_json).alias("value")


@dataclass(frozen=True)
class Folder:
    """A file source and sink. Writes are exactly-once and never overwrite. Reads also accept a single file.

    ``start="latest"`` skips files that existed when the job first ran. ``max_per_batch``
    limits the files per micro-batch. The ``text`` format is for output only.
    """

    path: str
    format: str = "parquet"
    start: str = "earliest"
    max_per_batch: int | None = None

    def __post_init__(self) -> None:
        require_one_of("format", self.format, ("parquet", "orc", "json", "text"))
        require_one_of("start", self.start, STARTING_OFFSETS)

    def read(self, spark: SparkSession, schema: str, spread: bool = False) -> DataFrame:
        df = (
            spark.read.schema(schema)
            .format(self.format)
            .load(self.path)
            .select(column_names(schema))
        )
        return self._spread(df) if spread else df

    def stream(
        self, spark: SparkSession, schema: str, checkpoint: str, spread: bool = False
    ) -> DataFrame:
        # Declaring the batch partition column lets a job start before its upstream job has written anything.
        reader = (
            spark.readStream.schema(f"{schema}, batch bigint")
            .format(self.format)
            .options(**UNLIMITED_FILE_AGE_OPTIONS)
        )
        if self.max_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_per_batch)
        parent, separator, name = self.path.rpartition("/")
        # Spark can only stream a single file through a glob pattern.
        df = reader.load(
            f"{parent}{separator}{{{name}}}"
            if files.is_file(spark, self.path)
            else self.path
        )
        if self.start == "latest":
            first_run_marker = f"{checkpoint}/first_run"
            files.write_once(spark, first_run_marker, b"")
            first_run_ts = timestamp_millis(
                lit(files.get_modification_time_ms(spark, first_run_marker))
            )
            df = df.filter(col("_metadata.file_modification_time") > first_run_ts)
        df = df.select(column_names(schema))
        return self._spread(df) if spread else df

    def write(
        self, df: DataFrame, value: str | None = None, key: str | None = None
    ) -> None:
        self._shape(df, value).write.format(self.format).options(**_JSON_OPTIONS).save(
            self.path
        )

    def write_batch(
        self, df: DataFrame, batch_id: int, value: str | None = None
    ) -> bool:
        files.claim_folder_for_stream(df.sparkSession, self.path)
        writer = (
            self._shape(df, value).write.format(self.format).options(**_JSON_OPTIONS)
        )
        return files.AtomicFolderWriter(df.sparkSession, self.path).write_once(
            f"batch={batch_id}", writer
        )

    def stream_writer(
        self, df: DataFrame, value: str | None = None
    ) -> DataStreamWriter:
        return (
            self._shape(df, value)
            .writeStream.format(self.format)
            .options(path=self.path, **_JSON_OPTIONS)
        )

    def in_batches_of(self, spark: SparkSession, max_bytes: int) -> "Folder":
        """Return a copy limited to about ``max_bytes`` per micro-batch, or this folder if all its files fit."""
        for num_files, cumulative_bytes in enumerate(
            accumulate(files.iter_file_sizes(spark, self.path))
        ):
            if cumulative_bytes > max_bytes:
                return replace(
                    self,
                    max_per_batch=min(
                        max(num_files, 1), self.max_per_batch or num_files + 1
                    ),
                )
        return self

    def _spread(self, df: DataFrame) -> DataFrame:
        num_tasks = get_parallelism(df.sparkSession)
        file_sizes = list(
            islice(
                files.iter_file_sizes(df.sparkSession, self.path),
                num_tasks * _SUFFICIENT_FILES_PER_TASK,
            )
        )
        has_enough_splits = (
            len(file_sizes) == num_tasks * _SUFFICIENT_FILES_PER_TASK
            or sum(file_sizes) >= num_tasks * _SUFFICIENT_BYTES_PER_TASK
        )
        return df if has_enough_splits else df.repartition(num_tasks, df.columns[0])

    def _shape(self, df: DataFrame, value: str | None) -> DataFrame:
        return df.select(to_message_column(value)) if self.format == "text" else df


@dataclass(frozen=True)
class ConsoleSink:
    """A debugging sink that prints a few rows of each batch, using ``label`` as the column header."""

    label: str = "value"

    def write(
        self, df: DataFrame, value: str | None = None, key: str | None = None
    ) -> None:
        # Sorting forces Spark to evaluate every row, not just those shown, so the job's metrics are complete.
        df.select(to_message_column(value).alias(self.label)).orderBy(1).show(
            truncate=False
        )

    def write_batch(
        self, df: DataFrame, batch_id: int, value: str | None = None
    ) -> bool:
        self.write(df, value)
        return True

    def stream_writer(
        self, df: DataFrame, value: str | None = None
    ) -> DataStreamWriter:
        return (
            df.select(to_message_column(value).alias(self.label))
            .writeStream.format("console")
            .option("truncate", False)
        )
