"""End-to-end note publishing and enrichment pipeline with per-file count reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, size

from trunkwatch.operators.models import RecordedModel
from trunkwatch.plans.inference.enrichment import ENRICHED_SCHEMA, enrich_notes
from trunkwatch.plans.notes.publishing import publish_note_stream
from trunkwatch.sources.tables import MODEL_REPLIES, NOTE_CSV_LINES, NOTE_MESSAGES
from trunkwatch.streaming.job import Replay, create_scratch_output


def reconcile_file_counts(
    lines: DataFrame, published: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Count each file's data lines and how many were published, got a valid model response and contain an amount."""
    outcomes = enriched.select(
        "record_id", "answered", (size("amounts") > 0).alias("has_amount")
    )
    return (
        lines.withColumnRenamed("line_id", "record_id")
        .join(
            published.select("record_id", lit(True).alias("published")),
            "record_id",
            "left",
        )
        .join(outcomes, "record_id", "left")
        .groupBy("file_name")
        .agg(
            count_if(col("line_no") != 1).alias("lines"),
            count_if("published").alias("published"),
            count_if("answered").alias("answered"),
            count_if("has_amount").alias("with_amount"),
        )
    )


def note_publish_to_inference_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored CSV lines, enrich the messages and reconcile the counts per file.

    The two jobs share only the topic. Each has its own checkpoint and can be restarted independently.
    """
    topic = create_scratch_output(spark)
    enriched_output = create_scratch_output(spark)
    publish_note_stream(Replay(spark), NOTE_CSV_LINES.folder(data_dir), topic)
    enrich_notes(
        Replay(spark),
        topic,
        RecordedModel(MODEL_REPLIES.read(spark, data_dir), "line_id"),
        enriched_output,
    )
    return reconcile_file_counts(
        NOTE_CSV_LINES.read(spark, data_dir),
        topic.read(spark, NOTE_MESSAGES.schema),
        enriched_output.read(spark, ENRICHED_SCHEMA),
    )
