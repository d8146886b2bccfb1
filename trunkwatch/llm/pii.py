"""PII detection and masking, using validated regex patterns and a skip-chain CRF tagger for free-form entities."""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from trunkwatch.llm.frames import (
    add_computed_columns,
    sample_passages,
    unique_column_name,
    sanitize_text,
)
from trunkwatch.llm.pii_examples import make_examples
from trunkwatch.llm.skip_chain import SkipChainCrf, Span

_PASSAGE_CHARACTERS = 70


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_valid_ipv4(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_luhn_valid(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    if not 16 <= len(digits) <= 19:
        return False
    return (
        sum(sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


# Maps each kind to (prefilter regex found in every match, pattern, validator). Where a pattern has a second
# alternative, it consumes the rest of a run that failed to match at its start, which keeps the search linear.
_PATTERNS = {
    "email": (
        "@",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]+",
        bool,
    ),
    "ip": (r"\.[0-9]", r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)|[0-9]+", _is_valid_ipv4),
    "card": ("[0-9]", r"([0-9](?:[ -]?[0-9])++)", _is_luhn_valid),
    "phone": (
        r"\+[0-9]",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)
# Every match contains one of these characters, and checking for them is far cheaper than running a regex.
_PREFILTER_CHARACTERS = "@0123456789"


def _find_pattern_matches(
    pattern: str, prefilter: str, text: str
) -> Iterator[re.Match]:
    """Yield matches of ``pattern`` on lines that match ``prefilter``. None of the patterns can span a newline."""
    end = 0
    while prefilter_match := re.compile(f"{prefilter}.*").search(text, end):
        start = text.rfind("\n", 0, prefilter_match.start()) + 1
        end = prefilter_match.end()
        yield from re.compile(pattern).finditer(text, start, end)


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and start."""
    if not any(char in text for char in _PREFILTER_CHARACTERS):
        return []
    return [
        Span(kind, *match.span())
        for kind, (prefilter, pattern, is_valid) in _PATTERNS.items()
        for match in _find_pattern_matches(pattern, prefilter, text)
        if match[1] and is_valid(match[1])
    ]


def _merged(spans: Sequence[Span]) -> list[Span]:
    """Sort spans by start and merge overlaps, keeping the kind of the earliest span (the longest on ties)."""
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(span.end, merged[-1].end))
        else:
            merged.append(span)
    return merged


def _filter_uncovered_spans(
    tagger_spans: Sequence[Span], regex_spans: Sequence[Span]
) -> Iterator[Span]:
    """Yield the tagger spans that are not fully covered by regex matches."""
    merged_spans = _merged(regex_spans)
    for span in tagger_spans:
        idx = bisect_right(
            merged_spans, span.start, key=lambda merged_span: merged_span.start
        )
        if idx == 0 or merged_spans[idx - 1].end < span.end:
            yield span


def _find_all_spans(texts: Sequence[str], tagger: SkipChainCrf) -> list[list[Span]]:
    spans_per_text = zip(map(pattern_spans, texts), tagger.tag(texts), strict=True)
    return [
        regex_spans + sorted(_filter_uncovered_spans(tagger_spans, regex_spans))
        for regex_spans, tagger_spans in spans_per_text
    ]


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, prev_end = [], 0
    for kind, start, end in _merged(spans):
        parts += [text[prev_end:start], f"[{kind.upper()}]"]
        prev_end = end
    return "".join([*parts, text[prev_end:]])


def fit_pii_tagger(
    df: DataFrame, text: str = "text", sample_size: int = 3000
) -> SkipChainCrf:
    """Fit a tagger for ``person``, ``address``, ``local_phone``, ``identifier`` and ``secret`` on this corpus.

    Training uses ``sample_size`` examples, each a short sampled passage with synthetic entities inserted.
    If hand-labeled data is available, call :meth:`SkipChainCrf.fit` on it instead.
    """
    return SkipChainCrf.fit(
        *make_examples(
            sample_passages(df, text, sample_size, _PASSAGE_CHARACTERS), sample_size
        )
    )


def find_personal_data(
    df: DataFrame, tagger: SkipChainCrf, text: str = "text"
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and exclusive ``end`` of all PII in the full text.

    Offsets are in code points. Regex matches come first, in ``PATTERN_KINDS`` order, and are always kept,
    even where kinds overlap. Tagger spans follow, ordered by kind and start, unless covered by regex matches.
    No shuffle is required. Null or empty texts have no spans, duplicate rows get identical results, an empty
    input returns no rows, and an existing ``spans`` column is replaced.
    """
    schema = "spans array<struct<kind:string,start:long,end:long>>"
    return add_computed_columns(
        df,
        sanitize_text(text),
        lambda texts: [_find_all_spans(texts.to_pylist(), tagger)],
        schema,
    )


def mask_personal_data(
    df: DataFrame, tagger: SkipChainCrf, text: str = "text"
) -> DataFrame:
    """Replace each span detected by :func:`find_personal_data` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged. Texts without spans (including nulls) and all other columns are unchanged.
    """

    def mask_batch(batch: pa.Array) -> list[list[str | None]]:
        texts = batch.to_pylist()
        texts_with_spans = zip(texts, _find_all_spans(texts, tagger), strict=True)
        return [
            [
                _mask_spans(original, spans) if spans else None
                for original, spans in texts_with_spans
            ]
        ]

    masked_col = unique_column_name(df, "masked")
    annotated_df = add_computed_columns(
        df, sanitize_text(text), mask_batch, f"{masked_col} string"
    )
    return annotated_df.withColumn(text, coalesce(masked_col, text)).drop(masked_col)
