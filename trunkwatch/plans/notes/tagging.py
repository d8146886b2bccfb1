"""Build per-note entity lists from tagged spans or keyword rules, and compare the two methods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
)

from trunkwatch.functions import entities
from trunkwatch.functions.entities import (
    KEYWORD_RULES,
    LABELS,
    LIST_COLUMNS,
    LISTS_SCHEMA,
)
from trunkwatch.functions.text import has_content
from trunkwatch.operators.materialize import observe_counts
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.sources.tables import CARE_NOTES, ENTITY_SPANS
from trunkwatch.streaming.job import Report, create_scratch_output


def collect_entity_lists(notes: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the seven entity lists for each note, deduplicated and ordered by first occurrence.

    Spans are deduplicated before ``collect_list``, so a note's aggregation buffer is bounded by its output size.
    """
    first_mentions = (
        spans.filter(col("span_label").isin(*LABELS))
        .groupBy("note_id", col("span_label").alias("label"), "span_text")
        .agg(F.min("start_pos").alias("start_pos"))
    )
    sorted_spans = sort_array(collect_list(struct("start_pos", "span_text", "label")))
    spans_by_note = first_mentions.groupBy("note_id").agg(sorted_spans.alias("spans"))
    entity_columns = (
        entities.entities_from_spans(col("spans"), label).alias(name)
        for label, name in LIST_COLUMNS.items()
    )
    return notes.join(spans_by_note, "note_id", "left").select(
        "note_id", *entity_columns
    )


def group_entities(
    spark: SparkSession, notes: Source, spans: Source, output: Sink, rejected: Sink
) -> Report:
    """Write the entity model's JSON response for each note in bulk, routing blank notes to ``rejected``."""
    archived_notes = notes.read(spark, CARE_NOTES.schema, spread=True)
    has_text = has_content(col("note_text"))
    blank_notes, rejected_metrics = observe_counts(
        archived_notes.filter(~has_text), rejected=True
    )
    rejected.write(blank_notes)

    entity_lists = collect_entity_lists(
        archived_notes.filter(has_text), spans.read(spark, ENTITY_SPANS.schema)
    )
    responses, accepted_metrics = observe_counts(
        entity_lists.withColumn("response", entities.response()), accepted=True
    )
    output.write(responses, value="response")
    return {**accepted_metrics.get, **rejected_metrics.get}


def note_entity_grouping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`group_entities` on the note archive and return the entity lists."""
    output = create_scratch_output(spark)
    group_entities(
        spark,
        CARE_NOTES.folder(data_dir),
        ENTITY_SPANS.folder(data_dir),
        output,
        create_scratch_output(spark),
    )
    return output.read(spark, f"note_id bigint, {LISTS_SCHEMA}")


def note_keyword_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every archived note using only the keyword fallback, for use when no model is available."""
    entity_columns = (
        entities.entities_from_keywords(col("note_text"), label).alias(
            LIST_COLUMNS[label]
        )
        for label in KEYWORD_RULES
    )
    return CARE_NOTES.read(spark, data_dir).select("note_id", *entity_columns)


def keyword_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the keyword fallback per label, using the tagged spans as ground truth."""
    rule_flags = CARE_NOTES.read(spark, data_dir).select(
        "note_id",
        *(
            entities.contains_keyword(col("note_text"), label).alias(f"rule_{label}")
            for label in KEYWORD_RULES
        ),
    )
    model_flags = (
        ENTITY_SPANS.read(spark, data_dir)
        .groupBy("note_id")
        .agg(
            *(
                bool_or(col("span_label") == label).alias(f"model_{label}")
                for label in KEYWORD_RULES
            )
        )
    )
    confusion_matrices = []
    for label in KEYWORD_RULES:
        rule_match = col(f"rule_{label}")
        model_match = col(f"model_{label}")
        conditions = {
            "both_found": rule_match & model_match,
            "rule_only": rule_match & ~model_match,
            "model_only": ~rule_match & model_match,
        }
        conditions["neither"] = ~rule_match & ~model_match
        confusion_matrices.append(
            struct(
                lit(label).alias("label"),
                *(count_if(c).alias(name) for name, c in conditions.items()),
            )
        )
    counts = (
        rule_flags.join(model_flags, "note_id")
        .agg(array(*confusion_matrices).alias("tables"))
        .select(inline("tables"))
    )
    true_positives = col("both_found")
    return counts.withColumns(
        {
            "rule_precision": try_divide(
                true_positives, true_positives + col("rule_only")
            ),
            "rule_recall": try_divide(
                true_positives, true_positives + col("model_only")
            ),
        }
    )
