"""Source for folders of customer note CSV files exported by upstream systems."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, pandas_udf, xxhash64
from pyspark.sql.streaming import DataStreamReader

from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import materialize
from trunkwatch.session import get_parallelism, register_pickle_by_value
from trunkwatch.sources.endpoints import UNLIMITED_FILE_AGE_OPTIONS, column_names
from trunkwatch.sources.tables import NOTE_CSV_LINES, NOTE_EXPORT_FILES

register_pickle_by_value(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class ExportFolder:
    """A source of ``note_export_files`` or ``note_csv_lines`` rows, depending on the requested schema.

    Lines are read in parallel splits from files of any size, and any byte-order mark is dropped. Streaming
    reads cannot count the lines of earlier splits, so their ``line_no`` starts at 1 and increases but has
    gaps at split boundaries. A legacy file is read as a single value and must be smaller than 2 GB. IDs
    are hashes of the path and line number.
    """

    path: str
    max_per_batch: int | None = None

    def read(self, spark: SparkSession, schema: str, spread: bool = False) -> DataFrame:
        return self._load(spark.read, schema, spread)

    def stream(
        self, spark: SparkSession, schema: str, checkpoint: str, spread: bool = False
    ) -> DataFrame:
        reader = spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
        if self.max_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_per_batch)
        return self._load(reader, schema, spread)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, schema: str, spread: bool
    ) -> DataFrame:
        if schema == NOTE_EXPORT_FILES.schema:
            exports_df = reader.load(self.path, "binaryFile", _BINARY_FILE_SCHEMA)
            return exports_df.select(
                xxhash64("path"), "path", "modificationTime", "content"
            ).toDF(*column_names(schema))
        if schema != NOTE_CSV_LINES.schema:
            raise ValueError(
                "a folder of CSV exports can only feed the jobs that read note files or their lines"
            )
        lines_df = _add_line_numbers(reader.text(self.path)).withColumn(
            "line_id", xxhash64("file_name", "line_no")
        )
        df = lines_df.select(column_names(schema))
        return (
            df.repartition(get_parallelism(df.sparkSession), "line_id")
            if spread
            else df
        )


def _number_lines_within_splits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Number the lines of each split from 1. Spark's built-in row counter is not supported in streaming queries."""
    counters = defaultdict(lambda: count(1))
    for split_ids in batches:
        yield split_ids.map(lambda split_id: next(counters[split_id]))


def _add_line_numbers(text_df: DataFrame) -> DataFrame:
    lines_df = text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("_metadata.file_block_start").alias("split"),
        make_valid_utf8("value").alias("line_text"),
    )
    line_no_in_split = pandas_udf(
        _number_lines_within_splits, "long"
    ).asNondeterministic()(xxhash64("file_name", "split"))
    if text_df.isStreaming:
        return lines_df.withColumn("line_no", col("split") + line_no_in_split)
    numbered_df = materialize(lines_df.withColumn("place", line_no_in_split))
    line_offset = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - col("count")
    offset_lookup = SkewSafeLookup(
        numbered_df.groupBy("file_name", "split")
        .count()
        .withColumn("earlier", line_offset),
        ["file_name", "split"],
    )
    return offset_lookup.join(numbered_df, spread_by="place").withColumn(
        "line_no", col("earlier") + col("place")
    )
