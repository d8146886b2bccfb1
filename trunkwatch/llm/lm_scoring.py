"""Text scoring with a byte-level context tree and a word-unigram baseline.

Both models are unpruned tables that grow with the corpus. Only their most frequent rows are sent to
the tasks; the long tail is joined. An item outside the top k accounts for at most about 1/k of all
occurrences, so common words do not become hot keys in that join.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    rint,
    struct,
    when,
)

from trunkwatch.llm.arrays import to_list_array, segment_sums
from trunkwatch.llm.context_tree import MAX_DEPTH, extract_byte_grams, add_code_lengths
from trunkwatch.llm.frames import (
    add_computed_columns,
    count_by_label,
    count_words_by_label,
    filter_most_frequent,
    split_words,
    sanitize_text,
)
from trunkwatch.operators.materialize import materialize, materialize_with_metrics

# Logarithms are summed as integer multiples of this unit, so scores do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-32
_SUM_COLUMNS = ("known", "word_units", "gram_units")
_PARTIAL_SCORES_SCHEMA = (
    "words long, bytes long, known long, word_units long, gram_units long, "
    "rare_words array<string>, rare_grams array<long>"
)


def _to_fixed_point(log_value: Column) -> Column:
    return rint(log_value / _FIXED_POINT_UNIT).cast("long")


def _words_to_byte_grams(
    words: pa.Array, word_counts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    return extract_byte_grams(
        pc.binary_join(to_list_array(words, word_counts), " "), depth
    )


def _aggregate_counts(partial_counts_df: DataFrame) -> DataFrame:
    train_count = F.sum(when(col("label"), col("count")).otherwise(0))
    return partial_counts_df.groupBy("item").agg(
        F.sum("count").alias("count"), train_count.alias("train_count")
    )


def _fit_gram_model(texts_df: DataFrame, depth: int) -> DataFrame:
    """Compute the fixed-point log10 probability (``gram_units``) of every byte n-gram in the corpus."""

    def count_grams(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            _words_to_byte_grams(*split_words(batch), depth)[0], return_counts=True
        )

    grams_df, metrics = materialize_with_metrics(
        _aggregate_counts(count_by_label(texts_df, count_grams, "long")),
        rows=count("*"),
    )
    gram_units = _to_fixed_point(col("bits") * -math.log10(2)).alias("gram_units")
    return materialize(
        add_code_lengths(grams_df, metrics["rows"], depth).select(
            "item", "count", gram_units
        )
    )


def _compute_partial_scores(
    texts_df: DataFrame, top_words_df: DataFrame, top_grams_df: DataFrame, depth: int
) -> DataFrame:
    """Sum each text's scores for the words and n-grams in the top-k tables, and list the unmatched ones."""
    word_table = top_words_df.drop("count").toArrow().combine_chunks()
    gram_table = top_grams_df.drop("count").toArrow()
    vocabulary = word_table["item"]
    gram_index = pd.Index(gram_table["item"].to_numpy())
    # Append a zero so that lookup misses (index -1) contribute nothing to the sums.
    known, word_units = (
        np.append(word_table[name].to_numpy(), 0) for name in ("known", "word_units")
    )
    gram_units = np.append(gram_table["gram_units"].to_numpy(), 0)

    def score_batch(batch: pa.Array) -> list:
        tokens, word_counts = split_words(batch)
        word_ids = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
        gram_codes, gram_counts = _words_to_byte_grams(tokens, word_counts, depth)
        gram_ids = gram_index.get_indexer(gram_codes)
        return [
            word_counts,
            gram_counts,
            segment_sums(known[word_ids], word_counts),
            segment_sums(word_units[word_ids], word_counts),
            segment_sums(gram_units[gram_ids], gram_counts),
            to_list_array(
                tokens.filter(word_ids < 0), segment_sums(word_ids < 0, word_counts)
            ),
            to_list_array(
                gram_codes[gram_ids < 0], segment_sums(gram_ids < 0, gram_counts)
            ),
        ]

    return add_computed_columns(
        texts_df, col("text"), score_batch, _PARTIAL_SCORES_SCHEMA, slice_size=2**21
    ).drop("text")


def score_texts(
    df: DataFrame,
    train: Column,
    text: str = "text",
    depth: int = 4,
    head_words: int = 2**18,
    head_grams: int = 2**20,
) -> DataFrame:
    """Train on the rows where ``train`` is true, and replace every row's text column with its scores.

    Text is lowercased (ASCII only), split on ASCII whitespace and terminated with an end-of-text token.
    The context tree encodes the UTF-8 bytes of the space-joined words and the end token, each conditioned
    on the preceding ``depth`` bytes. The result contains the other input columns plus:

    * ``score``, the text's log10 probability under the tree, and ``bits_per_byte``, its code length;
    * ``base_score``, the sum of log10((c + 0.5) / (N + 0.5 (V + 1))), for a token seen c times among
      N = ``train_tokens`` training tokens of which V are distinct;
    * ``n_tokens``, the token count, and ``n_known``, the number of tokens with c > 0.

    ``head_words`` (words of at most 64 bytes) and ``head_grams`` limit the lookup tables sent to the tasks
    and do not affect the results. A null or empty text has only the end token, and a null ``train`` is
    treated as false. Duplicate rows are counted and scored individually. Without training rows, every byte
    costs eight bits. An empty input returns no rows, and existing columns with the output names are replaced.
    """
    if not 2 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 2 to {MAX_DEPTH}")
    # The placeholder field keeps the struct non-empty when the text is the only column.
    passthrough_cols = struct("*").withField("n_tokens", lit(0)).dropFields(text)
    texts_df = df.select(
        passthrough_cols.alias("row"),
        train.eqNullSafe(True).alias("label"),
        sanitize_text(text).alias("text"),
    )

    train_count = col("train_count")
    word_counts_df = _aggregate_counts(count_words_by_label(texts_df))
    words_df, word_metrics = materialize_with_metrics(
        word_counts_df, tokens=F.sum(train_count), distinct=count_if(train_count > 0)
    )
    words_df = words_df.withColumns(
        {
            "known": (train_count > 0).cast("long"),
            "word_units": _to_fixed_point(log10(train_count + 0.5)),
        }
    )
    words_df = words_df.drop("train_count")
    grams_df = _fit_gram_model(texts_df, depth)

    top_words_df = filter_most_frequent(
        words_df.where(octet_length("item") <= 64), "count", head_words
    )
    partial_df = _compute_partial_scores(
        texts_df,
        top_words_df,
        filter_most_frequent(grams_df, "count", head_grams),
        depth,
    )
    partial_df, text_metrics = materialize_with_metrics(
        partial_df.withColumn("number", monotonically_increasing_id()),
        ends=count_if("label"),
    )

    def join_rare_items(column: str, model_df: DataFrame) -> DataFrame:
        return partial_df.select("number", explode(column).alias("item")).join(
            model_df.hint("shuffle_hash"), "item"
        )

    rare_items_df = (
        join_rare_items("rare_words", words_df)
        .drop("item")
        .unionByName(join_rare_items("rare_grams", grams_df).drop("item"), True)
    )
    rare_scores_df = rare_items_df.groupBy("number").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    )
    known, word_units, gram_units = (
        col(name) + coalesce(f"rare_{name}", lit(0)) for name in _SUM_COLUMNS
    )

    num_end_tokens = text_metrics["ends"]
    num_tokens = col("words") + 1
    train_tokens = word_metrics["tokens"] + num_end_tokens
    vocab_size = word_metrics["distinct"] + (num_end_tokens > 0)
    log_total = math.log10(train_tokens + 0.5 * (vocab_size + 1))
    output_row = (
        col("row")
        .withField("n_tokens", num_tokens)
        .withField("n_known", known + int(num_end_tokens > 0))
        .withField("train_tokens", lit(train_tokens).cast("long"))
        .withField(
            "base_score",
            word_units * _FIXED_POINT_UNIT
            + math.log10(num_end_tokens + 0.5)
            - num_tokens * log_total,
        )
        .withField("score", gram_units * _FIXED_POINT_UNIT)
        .withField(
            "bits_per_byte",
            gram_units * (-_FIXED_POINT_UNIT / math.log10(2)) / col("bytes"),
        )
    )
    return (
        partial_df.join(rare_scores_df, "number", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )
