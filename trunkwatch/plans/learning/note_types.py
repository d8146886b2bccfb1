"""Classify notes by their text to fill in the note types that agents left blank."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count_if,
    exp,
    explode,
    lit,
    lower,
    regexp_extract_all,
    rint,
    size,
    when,
    zeroifnull,
)

from trunkwatch.functions.binding import with_column_once
from trunkwatch.functions.text import has_content
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import observe_counts, materialize
from trunkwatch.operators.note_records import known_type
from trunkwatch.plans.learning import is_held_out
from trunkwatch.sources.endpoints import Sink, Source
from trunkwatch.sources.tables import CARE_NOTES
from trunkwatch.streaming.job import Report, create_scratch_output

log = logging.getLogger(__name__)

PREDICTION_SCHEMA = (
    "note_id bigint, known_type string, predicted_type string, confidence double"
)

_SMOOTHING = 0.2
# Added to every note's tokens so that every type is a candidate for every note.
_BIAS_TOKEN = ""
# Log weights are summed as integer multiples of this unit, so scores do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-30


def _read_note_texts(spark: SparkSession, notes: Source) -> DataFrame:
    non_blank_notes = notes.read(spark, CARE_NOTES.schema, spread=True).filter(
        has_content(col("note_text"))
    )
    return non_blank_notes.select(
        "note_id", "note_text", known_type().alias("known_type")
    )


def _words() -> Column:
    return array_union(
        regexp_extract_all(lower("note_text"), lit(r"\p{L}+"), 0),
        array(lit(_BIAS_TOKEN)),
    )


def fit_classifier(training_df: DataFrame) -> DataFrame:
    """Fit complement naive Bayes, which handles class imbalance, to predict ``known_type`` from ``note_text``.

    The model is a table with one row per co-occurring ``word`` and ``type``, so neither the vocabulary size
    nor the number of types is limited. A type's score for a note is the sum of ``gain`` over the matching
    words, plus its ``bias`` times the note's number of distinct words.
    """
    pairs = training_df.select(
        col("known_type").alias("type"), explode(_words()).alias("word")
    )
    counts = materialize(
        pairs.groupBy("word", "type").agg(
            count_if(col("word") != _BIAS_TOKEN).alias("notes")
        )
    )
    word_totals = SkewSafeLookup(
        counts.groupBy("word").agg(F.sum("notes").alias("of_word")), ["word"]
    )
    type_totals = SkewSafeLookup(
        counts.groupBy("type").agg(F.sum("notes").alias("of_type")), ["type"]
    )
    total = (
        type_totals.table.agg(zeroifnull(F.sum("of_type"))).first()[0]
        + _SMOOTHING * word_totals.row_count
    )
    smoothed_count = col("of_word") + _SMOOTHING
    log_weights = {
        "gain": F.log(smoothed_count / (smoothed_count - col("notes"))),
        "bias": F.log(total - col("of_type")),
    }
    weights = (
        rint(value / _FIXED_POINT_UNIT).cast("long").alias(name)
        for name, value in log_weights.items()
    )
    return type_totals.join(
        word_totals.join(counts, spread_by="type"), spread_by="word"
    ).select("word", "type", *weights)


def classify(notes: DataFrame, model: DataFrame) -> DataFrame:
    """Return each note's ``known_type`` (if any), ``predicted_type`` and ``confidence``, breaking ties by type name."""
    tokenized = with_column_once(notes, "words", _words()).withColumn(
        "size", size("words") - 1
    )
    words = tokenized.select(
        "note_id", "known_type", "size", explode("words").alias("word")
    )
    scores = (
        SkewSafeLookup(model, ["word"])
        .join(words, spread_by="note_id")
        .groupBy("note_id", "known_type", "type")
        .agg((F.sum("gain") + F.max(col("size") * col("bias"))).alias("score"))
        .withColumn(
            "behind", F.max("score").over(Window.partitionBy("note_id")) - col("score")
        )
    )
    odds = rint(exp(-col("behind") * _FIXED_POINT_UNIT) / _FIXED_POINT_UNIT).cast(
        "long"
    )
    return scores.groupBy("note_id", "known_type").agg(
        F.min(when(col("behind") == 0, col("type"))).alias("predicted_type"),
        (1 / _FIXED_POINT_UNIT / F.sum(odds)).alias("confidence"),
    )


def train_note_classifier(
    spark: SparkSession, notes: Source, model_path: str, output: Sink
) -> Report:
    """Train on 80% of the labelled notes, classify all other notes and report accuracy on the holdout set.

    If the training set is empty, so are the model and the output.
    """
    texts = _read_note_texts(spark, notes)
    is_labelled = col("known_type").isNotNull()
    is_train = is_labelled & ~is_held_out("note_id")

    fit_classifier(texts.filter(is_train)).write.parquet(model_path)
    model = spark.read.parquet(model_path)
    type_count = model.filter(col("word") == _BIAS_TOKEN).count()
    if type_count == 0:
        output.write(spark.createDataFrame([], PREDICTION_SCHEMA))
        return {"types": 0, "classified": 0}

    is_correct = col("predicted_type") == col("known_type")
    predictions = classify(texts.filter(~is_train), model)
    predictions, observation = observe_counts(
        predictions, classified=True, tested=is_labelled, right=is_correct
    )
    output.write(predictions)
    return {
        "types": type_count,
        **observation.get,
        "accuracy": observation.get["right"] / max(observation.get["tested"], 1),
    }


def note_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`train_note_classifier` and return the types predicted for notes outside the training set."""
    output = create_scratch_output(spark)
    report = train_note_classifier(
        spark, CARE_NOTES.folder(data_dir), create_scratch_output(spark).path, output
    )
    log.info("note classifier: %s", report)
    return output.read(spark, PREDICTION_SCHEMA)


def apply_note_classifier(
    spark: SparkSession, notes: Source, model_path: str, output: Sink
) -> Report:
    """Predict missing note types with a model saved by the training job."""
    unlabelled = _read_note_texts(spark, notes).filter(col("known_type").isNull())
    predictions, observation = observe_counts(
        classify(unlabelled, spark.read.parquet(model_path)), classified=True
    )
    output.write(predictions)
    return observation.get
