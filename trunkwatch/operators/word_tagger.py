"""A naive Bayes entity tagger, trained on labelled notes in a single aggregation.

Each word gets a BIO tag: outside any entity, or the beginning or inside of a labelled entity. The
features are hashed from the word and its neighbours, so training reduces to counting. The counts
are exact regardless of how the notes are partitioned, and the model size is bounded.

MLlib's naive Bayes smooths all classes equally, which assigns every unseen word, and so most names, to
the rarest tag. This model smooths each feature toward the tag priors, so unseen features have no effect.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lag,
    lead,
    length,
    lit,
    lower,
    pandas_udf,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    translate,
    upper,
    when,
    xxhash64,
)

from trunkwatch.functions.entities import LABELS
from trunkwatch.session import get_parallelism

_NUM_HASH_BUCKETS = 2**18
# BIO encoding: tag 0 is outside. The n-th label (1-based) uses 2n - 1 for beginning and 2n for inside.
_OUTSIDE_TAG = 0
_NUM_TAGS = 2 * len(LABELS) + 1
_MODEL_SCHEMA = "bucket int, tag int, words bigint"

_TOKEN_PATTERN = r"(?U)\G\s*+(?:\$?\d++(?:[.,]\d++){0,5}(?!\w)|\w++|\S)"

# Each template combines word forms or shapes at the given offsets from the current word.
_FEATURE_TEMPLATES = (
    (("form", 0),),
    (("form", -1), ("form", 0)),
    (("form", 0), ("form", 1)),
    (("form", -1), ("shape", 0)),
    (("shape", 0), ("form", 1)),
    (("form", -2), ("form", -1)),
    (("form", 1), ("form", 2)),
    (("form", -3), ("form", -2), ("shape", -1), ("shape", 0)),
)


def _note_window(*order_cols: Column | str) -> WindowSpec:
    return Window.partitionBy("note_id").orderBy(*order_cols)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _words(notes_df: DataFrame) -> DataFrame:
    """Tokenize notes into one row per ``word``, with its ``start_pos`` and ``piece`` (the word with leading whitespace).

    Notes are repartitioned before tokenization and every later step works within a note, which
    avoids shuffling the much larger number of word rows.
    """
    tokens = regexp_extract_all("note_text", lit(_TOKEN_PATTERN), 0)
    end_pos = F.sum(length("piece")).over(_cumulative_window(_note_window("index")))
    return (
        notes_df.repartition(get_parallelism(notes_df.sparkSession), "note_id")
        .select("note_id", posexplode(tokens).alias("index", "piece"))
        .withColumn("word", regexp_extract("piece", r"(?U)\S+", 0))
        .withColumn("start_pos", (end_pos - length("word")).cast("int"))
    )


def _with_features(words_df: DataFrame, window: WindowSpec) -> DataFrame:
    word = col("word")
    form = translate(lower(word), "123456789", "0" * 9)
    shape = F.hash(word == lower(word), word == upper(word), form.endswith("0"))

    def get_at_offset(col_name: str, offset: int) -> Column:
        return lead(col_name, offset, 0).over(window) if offset else col(col_name)

    hashes = (
        xxhash64(lit(index), *(get_at_offset(*part) for part in template))
        for index, template in enumerate(_FEATURE_TEMPLATES)
    )
    features = array(
        *(pmod(value, lit(_NUM_HASH_BUCKETS)).cast("int") for value in hashes)
    )
    return words_df.withColumns({"form": xxhash64(form), "shape": shape}).withColumn(
        "features", features
    )


def train(notes_df: DataFrame, spans_df: DataFrame, model_path: str) -> None:
    """Train on the notes and their spans, and write the model to a new directory. Spans of other notes are ignored."""
    span = struct(
        (col("start_pos").cast("long") + length("span_text")).alias("end"),
        col("start_pos").alias("start"),
        (array_position(lit(list(LABELS)), col("span_label")) * 2)
        .cast("int")
        .alias("inside_tag"),
    )
    annotations_df = (
        spans_df.where(col("span_label").isin(*LABELS))
        .groupBy("note_id", "start_pos")
        .agg(F.max(span).alias("span"))
        .repartition(get_parallelism(notes_df.sparkSession), "note_id")
    )
    # Interleave spans and words by position, then match each word to the preceding span with the greatest end offset.
    window = _note_window("start_pos", asc_nulls_first("index"))
    start_pos = col("start_pos")
    tag = when(
        start_pos < col("span.end"),
        col("span.inside_tag") - (start_pos == col("span.start")).cast("int"),
    )
    tagged_df = (
        _words(notes_df)
        .unionByName(annotations_df, allowMissingColumns=True)
        .withColumn("span", F.max("span").over(_cumulative_window(window)))
        .where(col("index").isNotNull())
        .withColumn("tag", coalesce(tag, lit(_OUTSIDE_TAG)))
    )
    feature_tags_df = _with_features(tagged_df, window).select(
        explode("features").alias("bucket"), "tag"
    )
    feature_tags_df.groupBy("bucket", "tag").agg(
        count("*").alias("words")
    ).write.parquet(model_path)


def _load(spark: SparkSession, model_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Load the tag log priors and per-bucket feature weights: 16 MB, regardless of the training set size."""
    counts_table = spark.read.schema(_MODEL_SCHEMA).parquet(model_path).toArrow()
    buckets, tags, word_counts = (column.to_numpy() for column in counts_table.columns)
    tag_totals = np.bincount(tags, word_counts, _NUM_TAGS) + 1
    priors = tag_totals / tag_totals.sum()
    weights = np.zeros((_NUM_HASH_BUCKETS, _NUM_TAGS), np.float32)
    weights[buckets, tags] = np.log1p(word_counts / priors[tags])
    return np.log(priors), weights


def predict(notes_df: DataFrame, model_path: str) -> DataFrame:
    """Predict entity spans with a saved model, returning ``note_id``, ``start_pos``, ``label`` and ``span_text``."""
    spark = notes_df.sparkSession
    model = spark.sparkContext.broadcast(_load(spark, model_path))

    @pandas_udf("int")
    def predict_tag_udf(features: pd.Series) -> pd.Series:
        log_priors, weights = model.value
        return pd.Series(
            (log_priors + weights[np.stack(features)].sum(axis=1)).argmax(axis=1)
        )

    window = _note_window("index")
    tag, label = col("tag"), col("label")
    follows_same_label = (lag(label).over(window) == label) & (
        lag("index").over(window) == col("index") - 1
    )
    text = (
        when(col("start_pos") == col("span_start"), col("word"))
        .otherwise(col("piece"))
        .alias("text")
    )
    return (
        _with_features(_words(notes_df), window)
        # Mark the UDF nondeterministic so it is not evaluated a second time for the filter.
        .withColumn("tag", predict_tag_udf.asNondeterministic()("features"))
        .where(tag != _OUTSIDE_TAG)
        .withColumn("label", get(lit(list(LABELS)), shiftright(tag - 1, 1)))
        .withColumn(
            "opener",
            when(follows_same_label & (tag % 2 == 0), None).otherwise(col("start_pos")),
        )
        .withColumn("span_start", F.max("opener").over(_cumulative_window(window)))
        .groupBy("note_id", "span_start", "label")
        .agg(
            array_join(
                sort_array(collect_list(struct("index", text)))["text"], ""
            ).alias("span_text")
        )
        .withColumnRenamed("span_start", "start_pos")
    )
