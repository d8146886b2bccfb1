"""Ingest, sample and deduplicate messages from the note topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from trunkwatch.functions.text import preview
from trunkwatch.operators.materialize import cached, observe_counts
from trunkwatch.operators.note_records import NOTE_KEYS, parse_notes
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.sources.tables import NOTE_MESSAGES
from trunkwatch.streaming.job import Replay, Report, StreamJob, create_scratch_output
from trunkwatch.streaming.sampling import EveryNthSampler


def ingest_notes(spark: SparkSession, source: Source, output: Sink) -> Report:
    """Parse note messages and their metadata into a typed table, skipping and counting malformed messages."""
    records = parse_notes(source.read(spark, NOTE_MESSAGES.schema, spread=True))
    records, metrics = observe_counts(records, read=True, skipped=~col("readable"))
    metadata_columns = ("source", "row_index", "generation_time")
    output.write(
        records.filter("readable").select(
            "record_id", *NOTE_KEYS, "event_ms", *metadata_columns
        )
    )
    return metrics.get


def note_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`ingest_notes` on the stored note messages and return the typed notes."""
    output = create_scratch_output(spark)
    ingest_notes(spark, NOTE_MESSAGES.folder(data_dir), output)
    return output.read(
        spark,
        "record_id bigint, can string, note_type string, text string, event_ms bigint, "
        "source string, row_index bigint, generation_time bigint",
    )


def sample_notes(
    job: StreamJob, source: Source, output: Sink, every: int = 10
) -> Report:
    """Write a preview of every nth valid note in each topic partition for spot checks."""
    sampler = EveryNthSampler(job, every)

    def write_sample(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as notes:
            output.write_batch(sampler.sample(notes, batch_id), batch_id)

    valid_notes = parse_notes(
        job.read(source, NOTE_MESSAGES.schema, spread=True)
    ).filter("readable")
    previews = valid_notes.select(
        "record_id", "topic_partition", "can", preview(col("text")).alias("preview")
    )
    return job.for_each_batch(job.counting(previews, notes=True), write_sample)


def note_every_tenth_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`sample_notes` on the stored note messages and return the sample."""
    output = create_scratch_output(spark)
    sample_notes(Replay(spark, at_once=True), NOTE_MESSAGES.folder(data_dir), output)
    return output.read(
        spark,
        "record_id bigint, topic_partition int, position bigint, can string, preview string",
    )


def note_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate notes republished by looping producers, keeping the record ID of the earliest copy."""
    notes = parse_notes(NOTE_MESSAGES.read(spark, data_dir, spread=True)).filter(
        "readable"
    )
    deduplicated = notes.groupBy(*NOTE_KEYS).agg(
        F.min(struct("arrived_at", "record_id")).alias("first"),
        count("*").alias("copies"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    first_arrival = col("first.arrived_at").alias("first_arrived_at")
    return deduplicated.select(
        "first.record_id", *NOTE_KEYS, "copies", first_arrival, "last_arrived_at"
    )
