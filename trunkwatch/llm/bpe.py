"""Byte-pair encoding (BPE) and decoding, with texts split at guaranteed token boundaries.

A merge can only join two bytes that are adjacent in some token. Any other byte pair is a token boundary
in every encoding, so the fragments between these boundaries are encoded independently and their IDs
concatenated. Fragments are short and repeat often, so they are deduplicated per batch before merging.

The vocabulary is loaded from a byte-level ``tokenizer.json``. The ``tokenizers`` library provides only
that file's normalizer and pre-tokenizer, whose Unicode tables determine the IDs. Fragment splitting,
merging and decoding are implemented here.
"""

import heapq
import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from trunkwatch.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    get_string_buffers,
)
from trunkwatch.llm.frames import add_computed_columns, sanitize_text

RaggedArray = tuple[np.ndarray, np.ndarray]

_NO_MERGE = 2**31 - 1
_MAX_VECTORIZED_LENGTH = 64
_CHUNKS_PER_BATCH = 2**14


def _build_byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes map to themselves; the rest are numbered from 256."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def _flatten_components(component: dict | None) -> Iterator[dict]:
    if component is not None and component["type"] == "Sequence":
        for child in (
            component.get("normalizers") or component.get("pretokenizers") or ()
        ):
            yield from _flatten_components(child)
    elif component is not None:
        yield component


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizers = list(_flatten_components(config["pre_tokenizer"]))
    added_tokens_are_literal = all(
        " " not in token["content"]
        and not any(token[option] for option in ("single_word", "lstrip", "rstrip"))
        and not (token["normalized"] and config["normalizer"])
        for token in config["added_tokens"]
    )
    requirements = {
        "a BPE model that always merges": model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        "byte-level words without an added space": any(
            step["type"] == "ByteLevel" for step in pre_tokenizers
        )
        and not any(step.get("add_prefix_space") for step in pre_tokenizers),
        "a normaliser that treats the ends of a text like its middle": not any(
            step["type"] in ("Strip", "Prepend")
            for step in _flatten_components(config["normalizer"])
        ),
        "added tokens that are matched as written": added_tokens_are_literal,
        "a byte-level decoder or none": (config["decoder"] or {"type": "ByteLevel"})[
            "type"
        ]
        == "ByteLevel",
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the tokenizer must have {' and '.join(unmet)}")


def _deduplicate_segments(
    data: np.ndarray, starts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the byte segments, returning the distinct values and each segment's index into them."""
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _find_segment_starts(split_mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return segment starts, splitting at ``offsets`` and between bytes i and i + 1 where ``split_mask[i]`` is true."""
    is_start = np.concatenate([[True], split_mask, [True]])
    is_start[offsets] = True
    return np.flatnonzero(is_start[: offsets[-1]])


def _gather_segments(
    segments: RaggedArray, indices: np.ndarray, group_sizes: np.ndarray
) -> RaggedArray:
    """Gather segments by index and concatenate them in groups of ``group_sizes``, returning IDs and group lengths."""
    ids, lengths = segments
    return ids[
        concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])
    ], segment_sums(lengths[indices], group_sizes)


def _concat_ragged_arrays(arrays: list[RaggedArray]) -> RaggedArray:
    ids, lengths = zip(
        (np.zeros(0, np.int32), np.zeros(0, np.int64)), *arrays, strict=True
    )
    return np.concatenate(ids), np.concatenate(lengths)


class Vocabulary:
    """The tokens and merges of a ``tokenizer.json``, read where the job is submitted and sent with its tasks.

    Its word splitter must end a word where a space follows it, as those of GPT-2 and CLIP do.
    """

    def __init__(self, path: str) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        _validate_tokenizer_config(config)
        tokenizer = Tokenizer.from_str(config_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        token_to_id = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        self._alphabet = _build_byte_alphabet()
        byte_chars = [
            chr(code) for code in sorted(self._alphabet, key=self._alphabet.get)
        ]
        self._inner_ids = np.array([token_to_id[char] for char in byte_chars], np.int32)
        self._final_ids = np.array(
            [token_to_id[char + suffix] for char in byte_chars], np.int32
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._pairs = pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            dtype=np.int64,
        )
        self._merged_ids = np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        )
        # Every adjacent byte pair in a token spans the left/right boundary of one of the merges that built it.
        self._may_join = np.zeros((256, 256), bool)
        for left, right in merges:
            self._may_join[
                self._alphabet[ord(left[-1])], self._alphabet[ord(right[0])]
            ] = True
        self._may_end_space = np.zeros(256, bool)
        self._may_end_space[
            [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
        ] = True

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(map(re.escape, self._added), key=len, reverse=True)
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._joins_bytes = config["decoder"] is not None
        to_bytes = self._as_bytes if self._joins_bytes else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in token_to_id.items()
            if token not in self._added
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )

    def _as_bytes(self, chars: str) -> bytes:
        return chars.translate(self._alphabet).encode("latin-1")

    def _merge_in_lockstep(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        """Vectorized BPE for short fragments. Each iteration merges every fragment's leftmost lowest-rank pair."""
        symbols, keep_mask = symbols.copy(), np.ones(len(symbols), bool)
        active_indices = np.arange(len(symbols))
        active_lengths = lengths
        while len(active_indices):
            active_symbols = symbols[active_indices].astype(np.int64)
            offsets = lengths_to_offsets(active_lengths)
            ranks = (
                np.append(
                    self._pairs.get_indexer(
                        active_symbols[:-1] << 32 | active_symbols[1:]
                    ),
                    -1,
                )
                & _NO_MERGE
            )
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(active_indices)), offsets[:-1]
            )
            has_merge = best_pairs >> 32 != _NO_MERGE
            left_positions = best_pairs[has_merge] & 0xFFFFFFFF
            symbols[active_indices[left_positions]] = self._merged_ids[
                best_pairs[has_merge] >> 32
            ]
            keep_mask[active_indices[left_positions + 1]] = False
            active_indices = active_indices[
                np.repeat(has_merge, active_lengths) & keep_mask[active_indices]
            ]
            active_lengths = active_lengths[has_merge] - 1
        return symbols[keep_mask], segment_sums(keep_mask, lengths)

    def _merge_with_heap(self, fragment: np.ndarray) -> RaggedArray:
        """Apply BPE merges to a single long fragment in O(n log n) time using a min-heap."""
        symbols = [*fragment.tolist(), None]
        prev_pos = list(range(-1, len(fragment)))
        next_pos = list(range(1, len(fragment) + 2))

        def get_rank(pos: int) -> int:
            if symbols[pos] is None or symbols[next_pos[pos]] is None:
                return _NO_MERGE
            pair = symbols[pos] << 32 | symbols[next_pos[pos]]
            return self._pairs.get_loc(pair) if pair in self._pairs else _NO_MERGE

        heap = sorted((get_rank(pos), pos) for pos in range(len(fragment)))
        while heap[0][0] != _NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                symbols[pos], symbols[next_pos[pos]] = int(self._merged_ids[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_rank(changed_pos), changed_pos))
        ids = np.array([symbol for symbol in symbols if symbol is not None], np.int32)
        return ids, np.array([len(ids)])

    def _encode_words(self, words: list[str]) -> RaggedArray:
        """Split byte-level words at guaranteed boundaries, merge each distinct fragment, and reassemble the words."""
        data = np.frombuffer(self._as_bytes("".join(words)), np.uint8)
        offsets = lengths_to_offsets(list(map(len, words)))
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        starts = _find_segment_starts(~self._may_join[data[:-1], data[1:]], offsets)
        fragments, fragment_indices = _deduplicate_segments(
            symbols.view(np.uint8), starts * symbols.itemsize
        )

        fragment_bytes, fragment_offsets = get_string_buffers(fragments)
        symbols, fragment_offsets = (
            fragment_bytes.view(np.int32),
            fragment_offsets // symbols.itemsize,
        )
        lengths = np.diff(fragment_offsets)
        is_long = lengths > _MAX_VECTORIZED_LENGTH
        merged = [
            self._merge_in_lockstep(
                symbols[np.repeat(~is_long, lengths)], lengths[~is_long]
            )
        ]
        merged += [
            self._merge_with_heap(
                symbols[fragment_offsets[i] : fragment_offsets[i + 1]]
            )
            for i in np.flatnonzero(is_long)
        ]
        inverse_order = np.argsort(np.argsort(is_long, kind="stable"))
        return _gather_segments(
            _concat_ragged_arrays(merged),
            inverse_order[fragment_indices],
            np.diff(np.searchsorted(starts, offsets)),
        )

    def _encode_chunks(self, chunks: list[str]) -> RaggedArray:
        """Split chunks into added tokens and normalized words, then encode them."""
        words = []
        added_ids = []
        added_positions = []
        chunk_offsets = [0]
        for chunk in chunks:
            for part in self._added_pattern.split(chunk):
                if part in self._added:
                    added_ids.append(self._added[part])
                    added_positions.append(len(words))
                else:
                    normalized = (
                        part
                        if self._normalizer is None
                        else self._normalizer.normalize_str(part)
                    )
                    words += [
                        word for word, _ in self._splitter.pre_tokenize_str(normalized)
                    ]
            chunk_offsets.append(len(words) + len(added_ids))
        segments = _concat_ragged_arrays(
            [
                self._encode_words(words),
                (np.array(added_ids, np.int32), np.ones(len(added_ids), int)),
            ]
        )
        segment_indices = np.insert(
            np.arange(len(words)),
            added_positions,
            len(words) + np.arange(len(added_ids)),
        )
        return _gather_segments(segments, segment_indices, np.diff(chunk_offsets))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs. Texts are first split before each space that follows non-whitespace."""
        data, offsets = get_string_buffers(texts)
        starts = _find_segment_starts(
            (data[1:] == ord(" ")) & ~self._may_end_space[data[:-1]], offsets
        )
        chunks, chunk_indices = _deduplicate_segments(data, starts)
        batches = (
            chunks[start : start + _CHUNKS_PER_BATCH]
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        )
        encoded_chunks = _concat_ragged_arrays(
            [
                self._encode_chunks(batch.cast(pa.large_string()).to_pylist())
                for batch in batches
            ]
        )
        return to_list_array(
            *_gather_segments(
                encoded_chunks, chunk_indices, np.diff(np.searchsorted(starts, offsets))
            )
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        tokens = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        lengths = ids.value_lengths().fill_null(0)
        if tokens.null_count:
            tokens, lengths = tokens.drop_null(), segment_sums(
                tokens.is_valid().to_numpy(False), lengths
            )
        joined = pc.binary_join(
            to_list_array(tokens, lengths), b"" if self._joins_bytes else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode_texts(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for the full text, without truncation or padding. Requires no shuffle.

    Special tokens are not inserted, but any that appear in the text are encoded. Null or empty text
    produces no IDs. Rank ties are broken by merging the leftmost pair first. Duplicate rows get identical
    results, empty input produces no rows, and existing columns with the output names are overwritten.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [ids, ids.value_lengths()]

    return add_computed_columns(
        df,
        sanitize_text(text_col),
        encode_batch,
        "token_ids array<int>, n_tokens long",
        slice_size=2**23,
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or overwrite the ``decoded`` column with the text of the token IDs, including special tokens.

    If the vocabulary has no decoder, the raw tokens are joined with spaces. Null or unknown IDs are
    skipped, and a null or empty list decodes to an empty string.
    """
    return add_computed_columns(
        df, col(ids_col), lambda batch: [vocabulary.decode(batch)], "decoded string"
    )
