"""Entity tagging of notes on the cluster instead of through the model service."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, every, lit

from trunkwatch.functions import entities
from trunkwatch.functions.entities import LABELS, LIST_COLUMNS
from trunkwatch.functions.text import has_content
from trunkwatch.operators import word_tagger
from trunkwatch.operators.materialize import cached, observe_counts
from trunkwatch.operators.neural_tagger import NeuralTagger
from trunkwatch.plans.learning import is_held_out
from trunkwatch.session import get_parallelism
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.sources.tables import CARE_NOTES, ENTITY_SPANS
from trunkwatch.streaming.job import Report, create_scratch_output

log = logging.getLogger(__name__)

_SPAN_KEY = ["note_id", "start_pos", "label", "span_text"]


def evaluate_spans(predicted: DataFrame, expected: DataFrame) -> Report:
    """Compute precision, recall and F1 of predicted spans. A true positive matches note, position, label and text."""
    combined = predicted.select(
        *_SPAN_KEY, lit(True).alias("is_prediction")
    ).unionByName(expected.select(*_SPAN_KEY, lit(False).alias("is_prediction")))
    spans = combined.groupBy(_SPAN_KEY).agg(
        bool_or("is_prediction").alias("found"), (~every("is_prediction")).alias("due")
    )
    is_match = col("found") & col("due")
    true_positives, num_predicted, num_expected = spans.agg(
        count_if(is_match), count_if("found"), count_if("due")
    ).first()
    return {
        "precision": true_positives / max(num_predicted, 1),
        "recall": true_positives / max(num_expected, 1),
        "f1": 2 * true_positives / max(num_predicted + num_expected, 1),
    }


def train_entity_tagger(
    spark: SparkSession, notes: Source, spans: Source, model_path: str, output: Sink
) -> Report:
    """Train a tagger on 80% of the labelled notes, tag all other notes and report metrics on the holdout set."""
    texts = notes.read(spark, CARE_NOTES.schema).select("note_id", "note_text").dropna()
    gold_spans = spans.read(spark, ENTITY_SPANS.schema)
    corpus = texts.join(
        gold_spans.groupBy("note_id").agg(lit(True).alias("tagged")), "note_id", "left"
    )
    is_labelled = col("tagged").isNotNull()
    held_out = is_held_out("note_id")

    word_tagger.train(
        corpus.filter(is_labelled & ~held_out), gold_spans.filter(~held_out), model_path
    )
    with cached(
        word_tagger.predict(corpus.filter(~is_labelled | held_out), model_path)
    ) as predicted:
        output.write(predicted)
        expected = gold_spans.filter(
            held_out & col("span_label").isin(*LABELS)
        ).withColumnRenamed("span_label", "label")
        test_notes = corpus.filter(is_labelled & held_out)
        return evaluate_spans(
            *(
                df.join(test_notes, "note_id", "semi")
                for df in (predicted, expected.distinct())
            )
        )


def entity_tagger_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`train_entity_tagger` and return the entities predicted for notes outside the training set."""
    model_path = create_scratch_output(spark).path
    output = create_scratch_output(spark)
    report = train_entity_tagger(
        spark,
        CARE_NOTES.folder(data_dir),
        ENTITY_SPANS.folder(data_dir),
        model_path,
        output,
    )
    log.info("entity tagger: %s", report)
    return output.read(
        spark, "note_id bigint, start_pos int, label string, span_text string"
    )


def apply_entity_tagger(
    spark: SparkSession, notes: Source, model_path: str, output: Sink
) -> Report:
    """Tag notes with a model saved by the training job and write the predicted entities."""
    spans, observation = observe_counts(
        word_tagger.predict(notes.read(spark, CARE_NOTES.schema), model_path),
        entities=True,
    )
    output.write(spans)
    return observation.get


def apply_neural_model(
    spark: SparkSession,
    notes: Source,
    model_path: str,
    output: Sink,
    window_tokens: int = 256,
) -> Report:
    """Write the seven entity lists for each non-blank note, using an ONNX model loaded on the executors."""
    texts = notes.read(spark, CARE_NOTES.schema).filter(has_content(col("note_text")))
    # Notes are cheap to read but expensive to tag, so partition by cluster parallelism rather than file size.
    repartitioned = texts.repartition(get_parallelism(spark), "note_id")
    tagged = repartitioned.withColumn(
        "spans", NeuralTagger(spark, model_path, window_tokens).spans(col("note_text"))
    )
    entity_columns = (
        entities.entities_from_spans(col("spans"), label).alias(name)
        for label, name in LIST_COLUMNS.items()
    )
    predictions, observation = observe_counts(
        tagged.select("note_id", *entity_columns), notes=True
    )
    output.write(
        predictions.withColumn("response", entities.response()), value="response"
    )
    return observation.get
