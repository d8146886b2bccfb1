"""A skip-chain conditional random field (CRF) for span tagging (Sutton and McCallum, 2004).

Adjacent tokens on a line form a linear chain. Skip edges connect consecutive occurrences of a capitalised or
digit-bearing token within a text, ignoring case and distance, and all share the same potentials. The graph
has cycles, so both training and inference compute marginals with loopy belief propagation. A name identified
from its context once is therefore also tagged where it appears without context. A token only gets skip edges
if the chain alone marks one of its occurrences as a candidate, so repetition alone never makes it an entity.

Evidence propagates one token along the chain per sweep. Inference therefore prunes regions that are out of
range of every token whose own features could start a span, which does not change the predicted spans.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd

from trunkwatch.llm.arrays import (
    TokenizedWords,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    softmax,
)
from trunkwatch.llm.fitting import minimise_with_adam, sum_by_index

_UPPER, _LOWER, _DIGIT = 1, 2, 4
_CHAIN_SWEEPS, _LOOPY_SWEEPS = 3, 3
_SWEEPS = _CHAIN_SWEEPS + _LOOPY_SWEEPS
_CANDIDATE_THRESHOLD = 0.4
_MIN_SUPPORT = 4
_TEXTS_PER_STEP = 200
_L2_PENALTY = 0.1
_PREFIX_LENGTH, _KEY_LENGTH = 4, 16

# Each template combines token attributes at the given offsets. "gap" is the separator before a token and "tail"
# the separator after it. All templates except the bias (first) and the prefix include the token's own case or
# shape, which ``_TokenGraph.stand_ins`` relies on.
_FEATURE_TEMPLATES = (
    (),
    (("shape", 0),),
    (("word", 0), ("case", 0)),
    (("prefix", 0),),
    (("gap", 0), ("case", 0), ("tail", 0)),
    (("word", -1), ("gap", 0), ("case", 0)),
    (("word", -2), ("word", -1), ("case", 0)),
    (("word", -2), ("gap", -1), ("case", -1), ("gap", 0), ("case", 0)),
    (("word", -3), ("word", -2), ("case", -1), ("gap", 0), ("case", 0)),
    (("case", -1), ("case", 0), ("word", 1), ("case", 1)),
    (("case", 0), ("case", 1), ("word", 2), ("case", 2)),
    (("shape", -2), ("gap", -1), ("shape", -1), ("gap", 0), ("shape", 0)),
    (("shape", -1), ("gap", 0), ("shape", 0), ("tail", 0), ("shape", 1)),
    (("shape", 0), ("tail", 0), ("shape", 1), ("tail", 1), ("shape", 2)),
)


class Span(NamedTuple):
    """A labelled text span, with code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def _character_class(char: str) -> int:
    return (
        _DIGIT
        if char.isdigit()
        else 0 if not char.isalpha() else _UPPER if char.isupper() else _LOWER
    )


class _TokenGraph(TokenizedWords):
    """The tokens of a batch of texts, with their features and edges. Neither crosses a text boundary."""

    def __init__(self, texts: Sequence[str]) -> None:
        super().__init__(texts)
        self.text = lengths_to_segment_ids(self.per_text)
        self.all_words = np.arange(len(self.starts))
        self._line_feeds = np.flatnonzero(self.codes == ord("\n"))
        char_classes = self.map(_character_class, np.uint8)
        lengths = self.ends - self.starts
        first_class = char_classes[self.starts]
        token_classes = np.bitwise_or.reduceat(char_classes, self.starts)
        # All tokens that mix letters and digits share one case pattern.
        self.case = np.where(
            token_classes > _DIGIT, _DIGIT + 1, token_classes + 8 * first_class
        )
        self._is_number = token_classes == _DIGIT
        self._is_like_a_key = (lengths >= _KEY_LENGTH) & (
            (token_classes > _DIGIT) | (token_classes == _UPPER)
        )
        self._is_marked = (lengths > 2) & (
            (first_class == _UPPER) | (token_classes & _DIGIT > 0)
        )

    def stand_ins(self, known_cases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the representative tokens to score and each token's index into them.

        A model with features for only ``known_cases`` cannot distinguish tokens with other case patterns
        unless they have a prefix feature, so those tokens share a single representative.
        """
        is_distinct = np.isin(self.case, known_cases) | self._is_like_a_key
        distinct_tokens = np.flatnonzero(is_distinct)
        inverse_indices = np.full(len(is_distinct), len(distinct_tokens))
        inverse_indices[distinct_tokens] = np.arange(len(distinct_tokens))
        return (
            np.append(distinct_tokens, np.flatnonzero(~is_distinct)[:1]),
            inverse_indices,
        )

    def around(self, tokens: np.ndarray, radius: int) -> np.ndarray:
        """Return the sorted indices of all tokens within ``radius`` positions of any of ``tokens``."""
        in_window = np.zeros(len(self.starts), bool)
        for offset in range(-radius, radius + 1):
            in_window.put(tokens + offset, True, mode="clip")
        return np.flatnonzero(in_window)

    def repeats_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return all tokens that skip edges may connect to any of ``tokens``."""
        eligible = np.flatnonzero(self._is_marked)
        selected = tokens[self._is_marked[tokens]]
        return eligible[
            np.isin(self.hashes[eligible], self.hashes[selected])
            & np.isin(self.text[eligible], self.text[selected])
        ]

    def chain_ends(self, tokens: np.ndarray) -> np.ndarray:
        """Return the positions in sorted ``tokens`` that are followed by a line break or an omitted token."""
        line_numbers = np.searchsorted(self._line_feeds, self.starts[tokens])
        return np.flatnonzero((np.diff(line_numbers) > 0) | (np.diff(tokens) > 1))

    def skips(
        self, tokens: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the endpoints of each candidate's first skip edge, then second, etc., as positions in ``tokens``."""
        eligible = np.flatnonzero(self._is_marked[tokens])
        eligible = eligible[np.argsort(self.hashes[tokens[eligible]], kind="stable")]
        is_repeat = (np.diff(self.hashes[tokens[eligible]]) == 0) & (
            np.diff(self.text[tokens[eligible]]) == 0
        )
        group_ids = lengths_to_offsets(~is_repeat)[: len(eligible)]
        positions = np.searchsorted(
            group_ids, np.unique(group_ids[is_candidate[eligible]])
        )
        has_next = np.append(is_repeat, False)
        while len(positions := positions[has_next[positions]]):
            yield eligible[positions], eligible[positions + 1]
            positions += 1

    def _shapes(self, tokens: np.ndarray) -> np.ndarray:
        lengths = self.ends[tokens] - self.starts[tokens]
        length_bins = np.where(
            self._is_number[tokens],
            np.minimum(lengths, 20),
            np.digitize(lengths, [2, _KEY_LENGTH]),
        )
        return mix64((self.case[tokens] + 64 * length_bins).astype(np.uint64) + 1)

    def _prefixes(self, tokens: np.ndarray) -> np.ndarray:
        return self.hash_of(
            self.starts[tokens],
            self.starts[tokens] + _PREFIX_LENGTH * self._is_like_a_key[tokens],
        )

    def _gaps(self, tokens: np.ndarray) -> np.ndarray:
        previous_ends = np.append(0, self.ends)[tokens]
        return self.hash_of(
            np.maximum(previous_ends, self.text_starts[self.text[tokens]] - 1),
            self.starts[tokens],
        )

    def _tails(self, tokens: np.ndarray) -> np.ndarray:
        next_starts = np.append(self.starts, len(self.codes))[tokens + 1]
        return self.hash_of(
            self.ends[tokens],
            np.minimum(next_starts, self.text_starts[self.text[tokens] + 1]),
        )

    def features(self, tokens: np.ndarray) -> list[np.ndarray]:
        """Return the feature hashes of ``tokens``, one array per template in ``_FEATURE_TEMPLATES``."""
        extractors = {
            "word": self.hashes.take,
            "prefix": self._prefixes,
            "case": lambda indices: mix64(self.case[indices].astype(np.uint64) + 1),
            "shape": self._shapes,
            "gap": self._gaps,
            "tail": self._tails,
        }
        text_offsets = lengths_to_offsets(self.per_text)
        first_token = text_offsets[self.text[tokens]]
        last_token = text_offsets[self.text[tokens] + 1] - 1
        attribute_hashes = {}
        for name, offset in set().union(*_FEATURE_TEMPLATES):
            clipped = np.clip(tokens + offset, first_token, last_token)
            # Pad with zero for positions outside the text.
            attribute_hashes[name, offset] = np.where(
                clipped == tokens + offset, extractors[name](clipped), 0
            )
        hashes = []
        for template_id, template in enumerate(_FEATURE_TEMPLATES):
            hashes.append(np.full(len(tokens), template_id, np.uint64))
            for attribute in template:
                hashes[-1] *= 0x9E3779B97F4A7C15
                hashes[-1] += attribute_hashes[attribute]
        return hashes


class _LabelledTokenGraph(_TokenGraph):
    """A token graph with one-hot ground-truth labels of shape (labels, tokens)."""

    def __init__(
        self, texts: Sequence[str], spans: Sequence[Sequence[Span]], kinds: list[str]
    ) -> None:
        super().__init__(texts)
        labels = np.zeros(len(self.starts), int)
        for text_start, text_spans in zip(self.text_starts[:-1], spans, strict=True):
            for kind, start, end in text_spans:
                labels[
                    slice(
                        *np.searchsorted(
                            self.starts, [text_start + start, text_start + end]
                        )
                    )
                ] = (kinds.index(kind) + 1)
        self.truth = np.ascontiguousarray(
            np.eye(len(kinds) + 1, dtype=np.float32)[:, labels]
        )

    def span_features(self) -> np.ndarray:
        """Return the feature hashes of tokens inside spans, deduplicated per text."""
        tokens = np.flatnonzero(self.truth[0] == 0)
        text_ids = np.tile(self.text[tokens].astype(np.uint64), len(_FEATURE_TEMPLATES))
        return np.unique([np.concatenate(self.features(tokens)), text_ids], axis=1)[0]


class _EdgeGroup:
    """Edges with shared potentials, and their messages.

    Each token is the left endpoint of at most one edge and the right endpoint of at most one edge.
    """

    def __init__(
        self, log_potentials: np.ndarray, ends: Sequence, absent: Sequence[int] = ()
    ) -> None:
        self._potentials, (self._left, self._right) = np.exp(log_potentials), ends
        self._absent = np.asarray(absent, np.intp)
        self._to_left = self._to_right = np.float32(1)

    def _cavities(self, beliefs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            beliefs[:, self._left] / self._to_left,
            beliefs[:, self._right] / self._to_right,
        )

    def pass_messages(self, beliefs: np.ndarray) -> None:
        """Pass messages both ways along all edges, replacing the previous messages in ``beliefs`` in place."""
        from_left, from_right = self._cavities(beliefs)
        to_left = self._potentials @ from_right
        to_right = self._potentials.T @ from_left
        for message in (to_left, to_right):
            message /= message.sum(0)
            message[:, self._absent] = 1
        beliefs[:, self._left] = from_left * to_left
        beliefs[:, self._right] *= to_right / self._to_right
        self._to_left, self._to_right = to_left, to_right

    def surplus(self, beliefs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the expected minus the observed edge count for each label pair."""
        from_left, from_right = (
            cavity / cavity.sum(0) for cavity in self._cavities(beliefs)
        )
        from_left /= (from_left * (self._potentials @ from_right)).sum(0)
        left_targets = targets[:, self._left].copy()
        from_left[:, self._absent] = left_targets[:, self._absent] = 0
        return (
            self._potentials * (from_left @ from_right.T)
            - left_targets @ targets[:, self._right].T
        )


def _logits(feature_ids: Sequence[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Compute unary logits from the token features, with shape (labels, tokens)."""
    feature_weights = weights[2 * weights.shape[1] :]
    return np.ascontiguousarray(
        sum(feature_weights.take(ids, 0) for ids in feature_ids).T
    )


def _pruning_log_odds_threshold(weights: np.ndarray, min_probability: float) -> float:
    """Find a log-odds threshold such that no token in a chain entirely below it can reach ``min_probability``.

    The odds are those of a span kind against the no-span label. Each message is upper-bounded, relative to
    its no-span entry, by assuming that every token has these odds for every kind.
    """
    potentials = np.exp(weights[: weights.shape[1]] - weights[0, 0], dtype=float)
    start_potentials = potentials[0, 1:]
    end_potentials = potentials[1:, 0]
    inside_potentials = potentials[1:, 1:]
    for log_odds in np.arange(0, -20, -0.5):
        odds = np.exp(log_odds)
        from_left = from_right = np.ones(len(start_potentials))
        for _ in range(_SWEEPS):
            from_left = np.maximum(
                from_left, start_potentials + odds * from_left @ inside_potentials
            )
            from_right = np.maximum(
                from_right, end_potentials + odds * inside_potentials @ from_right
            )
        if odds * from_left @ from_right < min_probability:
            return log_odds
    return -np.inf


def _run_belief_propagation(
    graph: _TokenGraph,
    feature_ids: Sequence[np.ndarray],
    weights: np.ndarray,
    tokens: np.ndarray | None = None,
) -> tuple[np.ndarray, list[_EdgeGroup]]:
    """Return the marginals, with shape (labels, tokens), and the edge groups with their final messages.

    The chain edges come first, followed by the skip edges. Inference is restricted to the sorted indices in
    ``tokens`` (all tokens by default), and ``feature_ids`` holds the features of those tokens.
    """
    tokens = graph.all_words if tokens is None else tokens
    num_labels = weights.shape[1]
    chain_weights = weights[:num_labels]
    skip_weights = weights[num_labels : 2 * num_labels]
    beliefs = softmax(_logits(feature_ids, weights), 0)
    chain_edges = _EdgeGroup(
        chain_weights, (slice(None, -1), slice(1, None)), graph.chain_ends(tokens)
    )
    for _ in range(_CHAIN_SWEEPS):
        chain_edges.pass_messages(beliefs)
    skip_groups = [
        _EdgeGroup(skip_weights, ends)
        for ends in graph.skips(
            tokens, beliefs[0] < (1 - _CANDIDATE_THRESHOLD) * beliefs.sum(0)
        )
    ]
    # A forward-backward schedule propagates evidence across all occurrences of a token in a single sweep.
    for edge_group in [*skip_groups, *skip_groups[-2::-1], chain_edges] * _LOOPY_SWEEPS:
        edge_group.pass_messages(beliefs)
    return beliefs / beliefs.sum(0), [chain_edges, *skip_groups]


@dataclass(frozen=True)
class SkipChainCrf:
    """A trained skip-chain CRF.

    ``weights`` has one column per label (0 means no span) and rows for chain edges, skip edges and features.
    Its last row is zero and is used for unknown features. All ``features`` come from tokens inside spans,
    and ``cases`` holds the case patterns (combinations of uppercase, lowercase and digits) seen in spans.
    """

    kinds: list[str]
    features: pd.Index
    weights: np.ndarray
    cases: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[str], spans: Sequence[Sequence[Span]], epochs: int = 20
    ) -> "SkipChainCrf":
        """Maximise the L2-regularised likelihood of the spans, approximating marginals with belief propagation.

        A feature must occur inside spans in at least ``_MIN_SUPPORT`` texts, to avoid memorising single values.
        """
        kinds = sorted({span.kind for text_spans in spans for span in text_spans})
        num_batches = ceil(len(texts) / _TEXTS_PER_STEP)
        batches = [
            _LabelledTokenGraph(texts[i::num_batches], spans[i::num_batches], kinds)
            for i in range(num_batches)
        ]
        feature_hashes, support = np.unique(
            np.concatenate([batch.span_features() for batch in batches]),
            return_counts=True,
        )
        features = pd.Index(feature_hashes[support >= _MIN_SUPPORT])
        cases = np.unique(
            np.concatenate([batch.case[batch.truth[0] == 0] for batch in batches])
        )
        batch_iter = cycle(
            (
                batch,
                np.array(
                    list(map(features.get_indexer, batch.features(batch.all_words)))
                ),
            )
            for batch in batches
        )

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            batch, feature_ids = next(batch_iter)
            beliefs, edge_groups = _run_belief_propagation(batch, feature_ids, weights)
            chain_grad, *skip_grads = (
                edge_group.surplus(beliefs, batch.truth) for edge_group in edge_groups
            )
            skip_grad = sum(skip_grads, np.zeros_like(chain_grad))
            errors = (beliefs - batch.truth).take(np.nonzero(feature_ids >= 0)[1], 1)
            feature_grad = sum_by_index(
                feature_ids[feature_ids >= 0], errors, len(features) + 1
            )
            return (
                np.concatenate([chain_grad, skip_grad + skip_grad.T, feature_grad])
                * num_batches
                + _L2_PENALTY * weights
            )

        num_labels = len(kinds) + 1
        weights = minimise_with_adam(
            compute_gradient,
            (2 * num_labels + len(features) + 1, num_labels),
            epochs * num_batches,
            0.3,
        )
        return cls(kinds, features, weights, cases)

    def _contested(
        self, graph: _TokenGraph, min_probability: float
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the tokens that could reach ``min_probability`` or influence one that could, and their features."""
        representatives, inverse_indices = graph.stand_ins(self.cases)
        feature_ids = [
            self.features.get_indexer(hashes)
            for hashes in graph.features(representatives)
        ]
        logits = _logits(feature_ids, self.weights)
        is_seed = (
            logits[1:] - logits[0]
            >= _pruning_log_odds_threshold(
                self.weights, min(min_probability, _CANDIDATE_THRESHOLD)
            )
        ).any(0)
        seeds = np.flatnonzero(is_seed[inverse_indices])
        repeats = graph.repeats_of(graph.around(seeds, _CHAIN_SWEEPS))
        # Seeds and repeats affect tokens up to ``_SWEEPS`` away, whose beliefs depend on another ``_SWEEPS`` tokens.
        tokens = graph.around(np.append(seeds, repeats), 2 * _SWEEPS)
        return tokens, [ids[inverse_indices[tokens]] for ids in feature_ids]

    def tag(
        self, texts: Sequence[str], min_probability: float = 0.5
    ) -> list[list[Span]]:
        """Predict the spans in each text.

        A span is a run of tokens on one line that share the same most likely kind, each with a probability
        of at least ``min_probability``.
        """
        graph = _TokenGraph(texts)
        active_tokens, feature_ids = self._contested(graph, min_probability)
        beliefs, _ = _run_belief_propagation(
            graph, feature_ids, self.weights, active_tokens
        )
        is_tagged = beliefs[1:].max(0, initial=0) >= min_probability
        tokens = active_tokens[is_tagged]
        kind_ids = beliefs[1:, is_tagged].argmax(0) if len(tokens) else tokens
        is_continuation = np.diff(kind_ids) == 0
        is_continuation[graph.chain_ends(tokens)] = False
        spans: list[list[Span]] = [[] for _ in texts]
        for token, kind_id, extends_span in zip(
            tokens, kind_ids, [False, *is_continuation], strict=False
        ):
            text_spans = spans[graph.text[token]]
            text_start = graph.text_starts[graph.text[token]]
            start = (
                text_spans.pop().start
                if extends_span
                else int(graph.starts[token] - text_start)
            )
            text_spans.append(
                Span(self.kinds[kind_id], start, int(graph.ends[token] - text_start))
            )
        return spans
