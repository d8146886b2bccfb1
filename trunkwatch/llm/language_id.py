"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements HeLI (Jauhiainen, Lindén and Jauhiainen, 2016). A word seen in any language is scored by its
log frequency in each language. An out-of-vocabulary word gets the mean score of its longest n-grams seen
in any language. A language that is missing a word or n-gram receives a fixed penalty for it.

The model is an unpruned table of all words and n-grams. Only its most frequent entries, the *head*, are
sent to tasks. The head is enough to classify any text whose other words are too few to change any digit
of its result. The remaining texts look up their missing features by joining against the full table.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from trunkwatch.llm.arrays import (
    CodePointArray,
    RollingHash,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
    softmax,
)
from trunkwatch.llm.frames import (
    add_computed_columns,
    count_words_by_label,
    slice_batches,
    filter_most_frequent,
    tally,
    sanitize_text,
)
from trunkwatch.operators.hot_keys import SkewSafeLookup
from trunkwatch.operators.materialize import materialize

UNDETERMINED_LANGUAGE = "und"

_RESULT_SCHEMA = "lang_pred string, score double"
_ENTRY_COLUMNS = ("feature", "order", "label", "count")
_WHOLE_WORD_ORDER = 0
# A missing feature is scored as if it were this many times rarer than the model's rarest feature of the same order.
_MISSING_PENALTY_FACTOR = 10
# At these log odds against all other languages combined, the probability rounds to exactly 1 in double precision.
_CONFIDENT_LOG_ODDS = 40


def _is_word_char(char: str) -> bool:
    return unicodedata.category(char)[0] in "LM"


class _LetterWords(CodePointArray):
    """Texts tokenized into words, where a word is a run of Unicode letters and marks."""

    def __init__(self, texts: Sequence[str]) -> None:
        super().__init__(texts)
        normalized = self.map(
            lambda char: ord(char.lower()[0] if _is_word_char(char) else " "), np.uint64
        )
        self._starts, self._ends = runs(normalized != ord(" "))
        self._hash_of = RollingHash(normalized)
        self.per_text = self.count_per_text(self._starts)
        self.text = lengths_to_segment_ids(self.per_text)

    def features(
        self, word_ids: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the words or their space-padded n-grams, and each hash's index into ``word_ids``."""
        starts = self._starts[word_ids]
        ends = self._ends[word_ids]
        if order == _WHOLE_WORD_ORDER:
            return self._hash_of(starts, ends).view(np.int64), np.arange(len(word_ids))
        padding = int(order > 1)
        counts = np.maximum(ends - starts + 2 * padding - order + 1, 0)
        positions = concat_ranges(starts - padding, counts)
        return (self._hash_of(positions, positions + order) + order).view(
            np.int64
        ), lengths_to_segment_ids(counts)


class _FeatureWeights:
    """In-memory model subset in CSR layout: entries ``offsets[i]`` to ``offsets[i + 1]`` hold feature i's languages.

    ``gains`` are log frequencies relative to the missing-feature penalty, so a language with no entry adds zero.
    """

    def __init__(
        self, entries: pa.Table, languages: list[str], penalties: np.ndarray
    ) -> None:
        entries = entries.sort_by("feature")
        features, sizes = np.unique(entries["feature"].to_numpy(), return_counts=True)
        self.features = pd.Index(features)
        self.offsets = lengths_to_offsets(sizes)
        self.languages = pc.index_in(
            entries["label"], pa.array(languages, pa.string())
        ).to_numpy()
        gains = (
            np.log(entries["count"].to_numpy())
            - penalties[self.languages, entries["order"].to_numpy()]
        )
        self.gains = gains.astype(np.float32)


class _Scorer:
    """Scoring state sent to tasks: the head, the known letters, and count statistics per language and order."""

    def __init__(
        self,
        summary: Sequence[Row],
        head: pa.Table,
        letters: np.ndarray,
        max_order: int,
    ) -> None:
        word_counts = {
            row.label: row.total for row in summary if row.order == _WHOLE_WORD_ORDER
        }
        self.languages = sorted(
            word_counts, key=lambda label: (-word_counts[label], label)
        )
        log_totals = np.zeros((len(self.languages), max_order + 1))
        log_floors = np.zeros(max_order + 1)
        for row in summary:
            log_totals[self.languages.index(row.label), row.order] = np.log(row.total)
            log_floors[row.order] = min(
                log_floors[row.order],
                np.log(row.least / row.total / _MISSING_PENALTY_FACTOR),
            )
        self._penalties = log_totals + log_floors
        self._largest_gain = max(
            (np.log(row.most / row.total) - log_floors[row.order] for row in summary),
            default=0,
        )
        self._backoff = (_WHOLE_WORD_ORDER, *range(max_order, 0, -1))
        self._head = _FeatureWeights(head, self.languages, self._penalties)
        self._letters = pd.Index(letters)

    def _sum(
        self, words: _LetterWords, shards: list[_FeatureWeights], orders: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the total gain per text and language, and the words with no match in ``shards`` at these orders."""
        totals, unscored = np.zeros(
            len(words.per_text) * len(self.languages)
        ), np.arange(len(words.text))
        for order in orders:
            hashes, word_idx = words.features(unscored, order)
            indexers = [shard.features.get_indexer(hashes) for shard in shards]
            match_counts = sum(
                np.bincount(word_idx[indexer >= 0], minlength=len(unscored))
                for indexer in indexers
            )
            for shard, indexer in zip(shards, indexers, strict=True):
                feature_idx = indexer[indexer >= 0]
                sizes = shard.offsets[feature_idx + 1] - shard.offsets[feature_idx]
                entries = concat_ranges(shard.offsets[feature_idx], sizes)
                entry_words = np.repeat(word_idx[indexer >= 0], sizes)
                flat_idx = (
                    words.text[unscored][entry_words] * len(self.languages)
                    + shard.languages[entries]
                )
                totals += np.bincount(
                    flat_idx,
                    shard.gains[entries] / match_counts[entry_words],
                    len(totals),
                )
            unscored = unscored[match_counts == 0]
        return totals.reshape(len(words.per_text), -1), unscored

    def _results(
        self, words: _LetterWords, totals: np.ndarray, unscored: np.ndarray
    ) -> list[np.ndarray]:
        """Return each text's language and score.

        Backoff ends at single letters, so a word is unknown only if it contains no known letter.
        """
        hashes, word_idx = words.features(unscored, 1)
        unknown_words = unscored[
            np.bincount(
                word_idx[self._letters.get_indexer(hashes) >= 0],
                minlength=len(unscored),
            )
            == 0
        ]
        coverage = 1 - np.bincount(
            words.text[unknown_words], minlength=len(totals)
        ) / np.maximum(words.per_text, 1)
        has_letter = np.logical_or.reduceat(
            words.map(str.isalpha, bool), words.text_starts[:-1]
        )
        predictions = np.array(self.languages, object)[totals.argmax(1)]
        return [
            np.where(has_letter, predictions, UNDETERMINED_LANGUAGE),
            softmax(totals, 1).max(1) * coverage * has_letter,
        ]

    def settle(self, texts: pa.Array) -> list[np.ndarray]:
        """Classify texts using only the head's words. The language is null if other words could change the result."""
        words = _LetterWords(texts.to_pylist())
        totals, unscored = self._sum(words, [self._head], [_WHOLE_WORD_ORDER])
        max_remaining_gain = (
            np.bincount(words.text[unscored], minlength=len(texts)) * self._largest_gain
        )
        cutoff = (
            totals.max(1)
            - max_remaining_gain
            - _CONFIDENT_LOG_ODDS
            - np.log(len(self.languages))
        )
        is_resolved = (max_remaining_gain == 0) | (
            (totals > cutoff[:, None]).sum(1) == 1
        )
        languages, scores = self._results(words, totals, unscored)
        return [np.where(is_resolved, languages, None), scores]

    def lacking(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's features missing from the head, backing off until each word has a match in the head."""
        words = _LetterWords(texts.to_pylist())
        unmatched = np.arange(len(words.text))
        missing = []
        for order in self._backoff:
            hashes, word_idx = words.features(unmatched, order)
            in_head = self._head.features.get_indexer(hashes) >= 0
            missing.append(
                (words.text[unmatched][word_idx[~in_head]], hashes[~in_head])
            )
            unmatched = unmatched[
                np.bincount(word_idx[in_head], minlength=len(unmatched)) == 0
            ]
        text_ids, features = map(np.concatenate, zip(*missing, strict=True))
        return [
            to_list_array(
                features[np.argsort(text_ids, kind="stable")],
                np.bincount(text_ids, minlength=len(texts)),
            )
        ]

    def classify(self, batch: pa.StructArray) -> list[np.ndarray]:
        """Classify each ``text`` using the head plus the model ``entries`` for the features from :meth:`lacking`."""
        entries = pa.Table.from_struct_array(batch.field("entries").flatten())
        distinct_entries = entries.group_by(
            list(_ENTRY_COLUMNS), use_threads=False
        ).aggregate([])
        shards = [
            self._head,
            _FeatureWeights(distinct_entries, self.languages, self._penalties),
        ]
        words = _LetterWords(batch.field("text").to_pylist())
        return self._results(words, *self._sum(words, shards, self._backoff))


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted model: the full ``features`` lookup table and the size-bounded ``scorer`` sent to tasks."""

    features: SkewSafeLookup
    scorer: _Scorer

    @property
    def languages(self) -> list[str]:
        """The model's languages, ordered by training word count (descending) and then by name."""
        return self.scorer.languages


def _count_features(vocabulary_df: DataFrame, max_order: int) -> DataFrame:
    """Return each ``feature`` with its ``order``, total ``frequency`` and ``counts`` by label.

    N-grams are extracted only once per distinct word.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for chunk in slice_batches(batches, "item", 2**18):
            words = _LetterWords(chunk["item"].to_pylist())
            for order in range(max_order + 1):
                hashes, word_idx = words.features(np.arange(len(words.text)), order)
                labels, counts = (
                    chunk[name].take(words.text[word_idx])
                    for name in ("label", "count")
                )
                orders = np.full(len(hashes), order, np.int8)
                yield pa.table(
                    {
                        "label": labels,
                        "order": orders,
                        "feature": hashes,
                        "count": counts,
                    }
                )

    keys = ["label", "order", "feature"]
    schema = "label string, order byte, feature long, count long"
    partial_counts_df = vocabulary_df.mapInArrow(
        lambda batches: tally(extract_features(batches), keys), schema
    )
    # Counts are already pre-aggregated per task, and repartitioning by feature lets both aggregations share a shuffle.
    entries_df = (
        partial_counts_df.repartition("feature")
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"))
    )
    counts_by_label = collect_list(struct("label", "count")).alias("counts")
    return entries_df.groupBy("feature", "order").agg(
        F.sum("count").alias("frequency"), counts_by_label
    )


def fit_language_profiles(
    df: DataFrame,
    text: str = "text",
    language: str = "lang",
    max_order: int = 5,
    head_entries: int = 2**19,
) -> LanguageProfiles:
    """Fit language profiles by counting all words and n-grams in rows with a non-null language.

    ``head_entries`` limits the number of (feature, language) pairs sent to tasks, at 24 bytes each, and
    does not affect results. The known letters are also sent; their number is bounded by the size of Unicode.
    """
    labelled_df = df.select(
        col(language).cast("string").alias("label"), sanitize_text(text).alias("text")
    )
    word_counts_df = count_words_by_label(labelled_df.where(col("label").isNotNull()))
    vocabulary_df = word_counts_df.groupBy("label", "item").agg(
        F.sum("count").alias("count")
    )
    features = SkewSafeLookup(_count_features(vocabulary_df, max_order), ["feature"])

    is_word = (col("order") == _WHOLE_WORD_ORDER).alias("is_word")
    entries_df = features.table.select(
        "feature", "order", "frequency", is_word, inline("counts")
    )
    summary_df = entries_df.groupBy("label", "order").agg(
        F.sum("count").alias("total"),
        F.min("count").alias("least"),
        F.max("count").alias("most"),
    )
    # All entries of a feature share the same frequency, so the head contains either all of them or none.
    head_df = filter_most_frequent(
        entries_df, "frequency", head_entries, per=["is_word"]
    ).select(*_ENTRY_COLUMNS)
    letters = (
        features.table.where(col("order") == 1)
        .select("feature")
        .toArrow()["feature"]
        .to_numpy()
    )
    return LanguageProfiles(
        features, _Scorer(summary_df.collect(), head_df.toArrow(), letters, max_order)
    )


def _identify_by_join(
    df: DataFrame, profiles: LanguageProfiles, text: str
) -> DataFrame:
    """Recompute ``lang_pred`` and ``score`` by joining against the full feature table."""
    row_id = monotonically_increasing_id().alias("number")
    texts_df = materialize(
        df.select(struct("*").alias("row"), sanitize_text(text).alias("text"), row_id)
    )
    missing_df = add_computed_columns(
        texts_df, col("text"), profiles.scorer.lacking, "features array<long>"
    )
    lookup_keys_df = missing_df.select(
        "number", explode(array_distinct("features")).alias("feature")
    )
    matched_df = profiles.features.join(lookup_keys_df, spread_by="number").select(
        "number", "feature", "order", inline("counts")
    )
    entries_df = matched_df.groupBy("number").agg(
        collect_list(struct(*_ENTRY_COLUMNS)).alias("entries")
    )
    enriched_df = texts_df.join(entries_df, "number", "left")
    scored_df = add_computed_columns(
        enriched_df, struct("text", "entries"), profiles.scorer.classify, _RESULT_SCHEMA
    )
    updated_row = (
        col("row")
        .withField("lang_pred", col("lang_pred"))
        .withField("score", col("score"))
    )
    return scored_df.select(updated_row.alias("row")).select("row.*")


def identify_languages(
    df: DataFrame,
    profiles: LanguageProfiles,
    text: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, predicted solely from each row's full text.

    Only texts that the head cannot resolve are materialized and shuffled: short texts, mixed-language texts,
    and texts made up mostly of rare or unseen words. The rest are scanned a second time unless ``keep_text``
    is false, which drops the text column from the result.

    The score is the top language's probability among the model's languages, multiplied by the fraction of
    words with at least one known feature, so text in an unseen script scores 0. Ties are broken by highest
    training word count, then by name. Texts that are null, empty or contain no letters get ``und`` and 0, as
    do all texts if the model has no languages. Duplicate rows get the same result, an empty input returns
    no rows, and existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    if not profiles.languages:
        scored_df = df.withColumns(
            {"lang_pred": lit(UNDETERMINED_LANGUAGE), "score": lit(0.0)}
        )
    else:
        first_pass_df = add_computed_columns(
            df, sanitize_text(text), profiles.scorer.settle, _RESULT_SCHEMA
        )
        is_resolved = col("lang_pred").isNotNull()
        if not keep_text:
            first_pass_df = materialize(
                first_pass_df.withColumn(text, when(~is_resolved, col(text)))
            )
        scored_df = first_pass_df.where(is_resolved).union(
            _identify_by_join(first_pass_df.where(~is_resolved), profiles, text)
        )
    return scored_df if keep_text else scored_df.drop(text)
