"""License notice detection using a paragraph classifier and template matching.

A multinomial logistic regression on a paragraph's word n-grams predicts a license family, ``unknown``
(a notice for any other license) or ordinary text. It is calibrated by temperature scaling on held-out
examples. A family is only reported if the paragraph also contains most of one of its templates.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from trunkwatch.llm.arrays import (
    RollingHash,
    TokenizedWords,
    lengths_to_offsets,
    lengths_to_segment_ids,
    softmax,
)
from trunkwatch.llm.fitting import minimise_with_adam, sum_by_index
from trunkwatch.llm.frames import add_computed_columns, sample_passages, sanitize_text
from trunkwatch.llm.license_templates import (
    HARD_NEGATIVES,
    NOTICE_PREFIXES,
    TEMPLATES,
    UNKNOWN_NOTICES,
)

UNKNOWN = "unknown"

_ORDINARY, _UNKNOWN, _FIRST_FAMILY = range(3)
_MAX_ORDER = 3
_L2_PENALTY = 0.05
_PASSAGE_CHARACTERS = 400
_EXAMPLES_PER_FAMILY = 150
_PASSAGES_PER_PARAGRAPH = (1, 1, 1, 1, 1, 2, 4, 16)


class LicenseNotice(NamedTuple):
    """A paragraph containing a license notice, with its predicted probability and template similarity."""

    family: str
    start: int
    end: int
    probability: float
    similarity: float


def _find_paragraph_starts(words: TokenizedWords) -> np.ndarray:
    """Return the index of each paragraph's first word. A single mid-sentence newline is treated as a line wrap."""

    def count_before_each_word(characters: str) -> np.ndarray:
        next_word_idx = np.searchsorted(
            words.starts, np.flatnonzero(words.map(characters.__contains__, bool))
        )
        return np.bincount(next_word_idx, minlength=len(words.starts) + 1)

    newline_counts = count_before_each_word("\n")
    is_start = (newline_counts > 1) | (newline_counts > 0) & (
        count_before_each_word(".!?") > 0
    )
    is_start[lengths_to_offsets(words.per_text)] = True
    return np.flatnonzero(is_start[:-1])


def _hash_ngrams(
    words: TokenizedWords, paragraph_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the word n-grams within each paragraph, returning the hashes and their paragraph ids."""
    paragraph_ids = lengths_to_segment_ids(paragraph_lengths)
    rolling_hash = RollingHash(words.hashes)
    hashes = [words.hashes]
    ngram_paragraph_ids = [paragraph_ids]
    for order in range(2, _MAX_ORDER + 1):
        starts = np.flatnonzero(
            paragraph_ids[: 1 - order] == paragraph_ids[order - 1 :]
        )
        hashes.append(rolling_hash(starts, starts + order))
        ngram_paragraph_ids.append(paragraph_ids[starts])
    return np.concatenate(hashes), np.concatenate(ngram_paragraph_ids)


def _generate_training_examples(
    templates: Sequence[Sequence[str]], passages: Sequence[str], seed: int
) -> tuple[list[str], np.ndarray]:
    """Generate labeled paragraphs: ordinary passages, and templates with word dropout and optional context."""
    rng = random.Random(seed)
    background_texts = [*passages, *HARD_NEGATIVES]

    def sample_background() -> str:
        return " ".join(
            rng.choices(background_texts, k=rng.choice(_PASSAGES_PER_PARAGRAPH))
        )

    def augment(template: str) -> str:
        name = "".join(rng.choices(ascii_lowercase, k=7))
        words = template.split()
        retained_words = [
            word
            for word in words
            if len(words) < 12 or word[0].isupper() or rng.random() > 0.05
        ]
        before, after = (
            sample_background() if rng.random() < 0.3 else "" for _ in range(2)
        )
        return " ".join(
            [before, rng.choice(NOTICE_PREFIXES), *retained_words, after]
        ).replace("{}", name)

    examples = [(sample_background(), _ORDINARY) for _ in background_texts]
    for label, class_templates in enumerate([[*HARD_NEGATIVES, "{}"], *templates]):
        num_examples = _EXAMPLES_PER_FAMILY * (1 if label >= _FIRST_FAMILY else 3)
        examples += [
            (augment(class_templates[i % len(class_templates)]), label)
            for i in range(num_examples)
        ]
    texts, labels = zip(*examples, strict=True)
    return list(texts), np.array(labels)


class LicenseClassifier:
    """Classifier for the license families in ``templates``, trained with ``passages`` as negative examples."""

    def __init__(
        self,
        passages: Sequence[str],
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
    ) -> None:
        self._families = list(templates)
        templates_by_class = [UNKNOWN_NOTICES, *templates.values()]
        template_words = TokenizedWords(
            [
                template
                for class_templates in templates_by_class
                for template in class_templates
            ]
        )
        negative_words = TokenizedWords(HARD_NEGATIVES)
        self._features = pd.Index(
            np.union1d(
                *(
                    _hash_ngrams(words, words.per_text)[0]
                    for words in (template_words, negative_words)
                )
            )
        )
        self._template_classes = (
            lengths_to_segment_ids(np.array(list(map(len, templates_by_class))))
            + _UNKNOWN
        )
        self._templates = np.zeros(
            (len(template_words.per_text), len(self._features)), bool
        )
        self._templates[self._present(template_words, template_words.per_text)] = True

        # Sampled passages are unlabeled, so exclude any that resemble a template from the negative examples.
        passage_words = TokenizedWords(passages)
        passage_ids, feature_ids = self._present(passage_words, passage_words.per_text)
        passage_features = np.split(
            feature_ids, np.searchsorted(passage_ids, np.arange(1, len(passages)))
        )
        negatives = [
            text
            for text, features in zip(passages, passage_features, strict=False)
            if not self._is_like_a_notice(features)
        ]

        self._weights = self._fit(
            *_generate_training_examples(templates_by_class, negatives[::2], seed=0)
        )
        self._weights /= self._temperature(
            *_generate_training_examples(templates_by_class, negatives[1::2], seed=1)
        )

    def _present(
        self, words: TokenizedWords, paragraph_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (paragraph id, feature id) pairs as two parallel arrays, in ascending order."""
        hashes, paragraph_ids = _hash_ngrams(words, paragraph_lengths)
        feature_ids = self._features.get_indexer(hashes)
        pairs = np.sort(
            paragraph_ids[feature_ids >= 0] * len(self._features)
            + feature_ids[feature_ids >= 0]
        )
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(self._features))

    @staticmethod
    def _logits(
        weights: np.ndarray,
        paragraph_ids: np.ndarray,
        feature_ids: np.ndarray,
        num_paragraphs: int,
    ) -> np.ndarray:
        """Compute logits of shape (paragraphs, classes). The last row of ``weights`` is the intercept."""
        return (
            sum_by_index(paragraph_ids, weights.T.take(feature_ids, 1), num_paragraphs)
            + weights[-1]
        )

    def _fit(self, texts: list[str], labels: np.ndarray) -> np.ndarray:
        words = TokenizedWords(texts)
        paragraph_ids, feature_ids = self._present(words, words.per_text)
        one_hot_labels = np.eye(_FIRST_FAMILY + len(self._families))[labels]

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            errors = (
                softmax(
                    self._logits(weights, paragraph_ids, feature_ids, len(texts)), 1
                )
                - one_hot_labels
            )
            feature_gradients = sum_by_index(
                feature_ids, errors.T.take(paragraph_ids, 1), len(self._features)
            )
            return np.vstack(
                [feature_gradients + _L2_PENALTY * weights[:-1], errors.sum(0)]
            )

        return minimise_with_adam(
            compute_gradient,
            (len(self._features) + 1, one_hot_labels.shape[1]),
            steps=60,
            rate=0.5,
        )

    def _temperature(self, texts: list[str], labels: np.ndarray) -> float:
        """Return the temperature that maximizes held-out likelihood, using Platt's smoothed targets."""
        words = TokenizedWords(texts)
        logits = self._logits(
            self._weights, *self._present(words, words.per_text), len(texts)
        )
        smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
        targets = (
            np.eye(logits.shape[1])[labels] * (1 - smoothing)
            + smoothing / logits.shape[1]
        )
        return max(
            np.geomspace(0.5, 4, 25),
            key=lambda temperature: (
                targets * np.log(softmax(logits / temperature, 1))
            ).sum(),
        )

    def _shares(
        self, features: np.ndarray, feature_mask: np.ndarray | bool = True
    ) -> np.ndarray:
        """Return the fraction of each template's n-grams found in ``features``, restricted to ``feature_mask``."""
        templates = self._templates & feature_mask
        return templates[:, features].sum(1) / np.maximum(
            np.count_nonzero(templates, 1), 1
        )

    def _is_like_a_notice(self, features: np.ndarray) -> bool:
        return self._shares(features).max() > 0.5

    def _judge(
        self, features: np.ndarray, min_similarity: float
    ) -> Iterator[tuple[str, float, float]]:
        """Yield (family, probability, similarity) for each license in a paragraph classified as a notice.

        If the first prediction matches no template of its family, yield ``unknown``, provided the paragraph
        contains over half of any template. After a confirmed prediction, mask that family's n-grams and
        classify the remainder among the other families to detect additional licenses.
        """
        feature_mask = np.ones(len(self._features), bool)
        class_mask = np.ones(self._weights.shape[1], bool)
        while class_mask.any():
            logits = (
                self._weights[features[feature_mask[features]]].sum(0)
                + self._weights[-1]
            )
            probabilities = softmax(np.where(class_mask, logits, -np.inf), 0)
            best_class = _UNKNOWN + probabilities[_UNKNOWN:].argmax()
            similarity = float(
                self._shares(features, feature_mask)[
                    self._template_classes == best_class
                ].max(initial=0)
            )
            if best_class == _UNKNOWN or similarity < min_similarity:
                if class_mask.all() and self._is_like_a_notice(features):
                    yield UNKNOWN, float(1 - probabilities[_ORDINARY]), similarity
                return
            yield self._families[best_class - _FIRST_FAMILY], float(
                probabilities[best_class]
            ), similarity
            feature_mask &= ~self._templates[self._template_classes == best_class].any(
                0
            )
            class_mask[[_ORDINARY, _UNKNOWN, best_class]] = False

    def scan(
        self, texts: Sequence[str], min_similarity: float = 0.6
    ) -> list[list[LicenseNotice]]:
        """Return the license notices in each text, ordered by position."""
        words = TokenizedWords(texts)
        paragraph_starts = _find_paragraph_starts(words)
        paragraph_lengths = np.diff(paragraph_starts, append=len(words.starts))
        paragraph_ids, feature_ids = self._present(words, paragraph_lengths)
        ordinary_probs = softmax(
            self._logits(
                self._weights, paragraph_ids, feature_ids, len(paragraph_lengths)
            ),
            1,
        )[:, _ORDINARY]
        notices: list[list[LicenseNotice]] = [[] for _ in texts]
        for i in np.flatnonzero(ordinary_probs < 0.5):
            start = words.starts[paragraph_starts[i]]
            end = words.ends[paragraph_starts[i] + paragraph_lengths[i] - 1]
            text_idx = np.searchsorted(words.text_starts, start, "right") - 1
            span = int(start - words.text_starts[text_idx]), int(
                end - words.text_starts[text_idx]
            )
            features = feature_ids[slice(*np.searchsorted(paragraph_ids, [i, i + 1]))]
            notices[text_idx] += [
                LicenseNotice(family, *span, *scores)
                for family, *scores in self._judge(features, min_similarity)
            ]
        return notices


def fit_license_classifier(
    df: DataFrame, text: str = "text", sample_size: int = 2000
) -> LicenseClassifier:
    """Fit a classifier on the templates, using up to ``sample_size`` passages from ``df`` as negative examples."""
    return LicenseClassifier(
        sample_passages(df, text, sample_size, _PASSAGE_CHARACTERS)
    )


def scan_licenses(
    df: DataFrame,
    classifier: LicenseClassifier,
    text: str = "text",
    min_similarity: float = 0.6,
) -> DataFrame:
    """Add a ``notices`` column with one :class:`LicenseNotice` per license and paragraph, ordered by position.

    The full text is scanned. A paragraph must contain at least ``min_similarity`` of the n-grams of one of
    the family's templates, or the notice is reported as ``unknown``. Ties go to the family listed first.
    No shuffle is required. Null or empty texts have no notices, duplicate rows get identical results, an
    empty input returns no rows, and an existing ``notices`` column is replaced.
    """
    schema = "notices array<struct<family:string,start:long,end:long,probability:double,similarity:double>>"
    return add_computed_columns(
        df,
        sanitize_text(text),
        lambda texts: [classifier.scan(texts.to_pylist(), min_similarity)],
        schema,
    )
