"""TF-IDF weights for word shingles, using exact document frequencies over the whole corpus.

Texts are read once and never shuffled. Each task splits its texts into *blocks* and emits one 8-byte posting
per distinct shingle in a block to that shingle's hash *bucket*, so even a shingle present in every text does
not create a hot key. Each bucket aggregates its postings and returns to each block the document frequencies
of shingles found in multiple texts. The block then builds its vectors from these responses and its *manifest*.

A shingle's weight is its term frequency times 1 + log(N / df), where N, the number of distinct texts, is also
the base of the logarithm. The IDF is thus 2 for a shingle in one text and 1 for a shingle in all texts, at any
corpus size. With a fixed base, the few rare shingles introduced by an edit would outweigh all the shingles
shared by a large cluster of near-duplicates.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from trunkwatch.llm.arrays import (
    RollingHash,
    TokenizedWords,
    to_list_array,
    slice_by_size,
    from_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
    concat_ranges,
)
from trunkwatch.llm.frames import slice_batches
from trunkwatch.session import get_parallelism

# Weights are fixed-point integers in units of 1 / IDF_UNIT, so their sums are exact.
IDF_UNIT = 1024
VECTOR_SCHEMA = "node binary, shingles array<long>, tf array<long>, idf array<long>, shared long, total long, sketch array<long>"

# A posting's low bits hold a text's index within its block. The high bits and the bucket id form the shingle hash.
_TEXT_INDEX_BITS = 16
_TEXT_INDEX_MASK = 2**_TEXT_INDEX_BITS - 1
_BLOCK_BYTES = 2**22
_TEXT_BYTES_PER_BUCKET = 2**23
_INT64_LIST_TYPE = pa.list_(pa.int64())
# A regular message holds one block's postings for one bucket, with each posting's document frequency in `texts`.
# A manifest has its own negative bucket id. Its `postings` are the shingle hashes of all occurrences after the
# first in the block, and its `texts` are the corresponding text indices.
_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.binary(),
        "bucket": pa.int64(),
        "postings": _INT64_LIST_TYPE,
        "texts": _INT64_LIST_TYPE,
        "nodes": pa.list_(pa.binary()),
        "sizes": _INT64_LIST_TYPE,
    }
)


def hash_word_shingles(
    texts: Sequence[str], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the shingle count per text.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words = TokenizedWords([text.casefold() for text in texts])
    widths = np.minimum(words.per_text, width)
    counts = (words.per_text - widths + 1) * (widths > 0)
    starts = concat_ranges(lengths_to_offsets(words.per_text)[:-1], counts)
    return RollingHash(words.hashes)(starts, starts + np.repeat(widths, counts)), counts


def compute_idf(doc_freqs: np.ndarray, text_count: int) -> np.ndarray:
    """Compute fixed-point IDF weights from document frequencies."""
    return np.rint(
        IDF_UNIT * (2 - np.log(doc_freqs) / math.log(max(text_count, 2)))
    ).astype(np.int64)


def _mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a new run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], 0)
    return is_start


def _build_block_messages(
    block: pa.RecordBatch, width: int, bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    hashed_chunks = [
        hash_word_shingles(chunk["text"].to_pylist(), width)
        for chunk in slice_batches([block], "text", 2**18)
    ]
    shingles, shingle_counts = map(np.concatenate, zip(*hashed_chunks, strict=True))
    truncated_bits = max(_TEXT_INDEX_BITS - bucket_bits, 0)
    shingles = shingles >> truncated_bits << truncated_bits
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_indices = lengths_to_segment_ids(shingle_counts)[order]

    is_first = _mark_run_starts(shingles)
    block_id = block["node"][0].as_py()
    doc_freqs = segment_sums(
        _mark_run_starts(shingles, text_indices),
        np.diff(np.flatnonzero(is_first), append=len(shingles)),
    )
    postings = (shingles[is_first] << bucket_bits).view(np.int64) | text_indices[
        is_first
    ]
    buckets, lengths = np.unique(
        (shingles[is_first] >> 64 - bucket_bits).view(np.int64), return_counts=True
    )
    list_columns = [to_list_array(postings, lengths), to_list_array(doc_freqs, lengths)]
    nulls = [None] * len(buckets)
    yield pa.record_batch(
        [[block_id] * len(buckets), buckets, *list_columns, nulls, nulls],
        schema=_MESSAGE_SCHEMA,
    )

    repeat_columns = [shingles[~is_first].view(np.int64), text_indices[~is_first]]
    manifest = [
        block_id,
        ~int.from_bytes(block_id[:7]),
        *repeat_columns,
        block["node"].to_pylist(),
        shingle_counts,
    ]
    yield pa.record_batch([[value] for value in manifest], schema=_MESSAGE_SCHEMA)


def _reduce_bucket(messages: pa.Table) -> pa.Table:
    """Aggregate a bucket's document frequencies and keep only the shingles found in multiple texts."""
    if messages["bucket"][0].as_py() < 0:
        return messages
    postings, lengths = from_list_array(messages["postings"])
    shingle_ids = pd.factorize(postings >> _TEXT_INDEX_BITS)[0]
    doc_freqs = np.bincount(shingle_ids, from_list_array(messages["texts"])[0]).astype(
        np.int64
    )[shingle_ids]
    is_shared = doc_freqs > 1
    lengths = segment_sums(is_shared, lengths)
    for name, values in (("postings", postings), ("texts", doc_freqs)):
        messages = messages.set_column(
            _MESSAGE_SCHEMA.get_field_index(name),
            name,
            to_list_array(values[is_shared], lengths),
        )
    return messages.filter(lengths > 0)


def _build_block_vectors(
    messages: pa.Table, bucket_bits: int, text_count: int, min_share: float
) -> pa.Table:
    is_manifest = pc.less(messages["bucket"], 0)
    manifest = messages.filter(is_manifest)
    responses = messages.filter(pc.invert(is_manifest))
    postings, lengths = from_list_array(responses["postings"])
    buckets = np.repeat(responses["bucket"].to_numpy(), lengths)
    shingles = buckets << 64 - bucket_bits | (
        (postings & ~_TEXT_INDEX_MASK).view(np.uint64) >> bucket_bits
    ).view(np.int64)

    repeat_indices = pd.Index(shingles).get_indexer(
        from_list_array(manifest["postings"])[0]
    )
    text_indices = np.append(
        postings & _TEXT_INDEX_MASK,
        from_list_array(manifest["texts"])[0][repeat_indices >= 0],
    )
    pairs, tf = np.unique(
        text_indices << 32
        | np.append(np.arange(len(shingles)), repeat_indices[repeat_indices >= 0]),
        return_counts=True,
    )
    shingle_counts = from_list_array(manifest["sizes"])[0]
    shingle_indices = pairs & 0xFFFFFFFF
    idf = compute_idf(from_list_array(responses["texts"])[0], text_count)[
        shingle_indices
    ]
    vector_lengths = np.bincount(pairs >> 32, minlength=len(shingle_counts))

    shared_weight = segment_sums(tf * idf, vector_lengths)
    total_weight = shared_weight + (
        shingle_counts - segment_sums(tf, vector_lengths)
    ) * compute_idf(np.ones(1), text_count)
    columns = [
        manifest["nodes"][0].values,
        *(
            to_list_array(values, vector_lengths)
            for values in (shingles[shingle_indices], tf, idf)
        ),
    ]
    vectors = pa.table(
        [*columns, shared_weight, total_weight],
        ["node", "shingles", "tf", "idf", "shared", "total"],
    )
    return vectors.filter(shared_weight / np.maximum(total_weight, 1) >= min_share)


def build_shared_shingle_vectors(
    texts_df: DataFrame,
    text_count: int,
    text_bytes: int,
    width: int,
    min_share: float,
    sketch: Callable[[pa.Table], pa.Array],
) -> DataFrame:
    """Build TF-IDF shingle vectors with ``VECTOR_SCHEMA`` from distinct texts (``node``, ``text``).

    Vectors list only shingles that also occur in another text. ``shared`` is their weight and ``total`` is
    the weight of the whole text. ``shared / total`` is an upper bound on the weighted Jaccard similarity to
    any other text, so texts below ``min_share`` are pruned without losing any pair that meets the threshold.
    ``sketch`` computes the last column from the others in the same Python worker, because a second worker
    per task would stay resident in executor memory.
    """
    num_buckets = max(
        4 * get_parallelism(texts_df.sparkSession), text_bytes // _TEXT_BYTES_PER_BUCKET
    )
    bucket_bits = (num_buckets - 1).bit_length()

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy() + (
                _BLOCK_BYTES >> _TEXT_INDEX_BITS
            )
            for block_slice in slice_by_size(sizes, _BLOCK_BYTES):
                yield from _build_block_messages(batch[block_slice], width, bucket_bits)

    def build_vectors(messages: pa.Table) -> pa.Table:
        vectors = _build_block_vectors(messages, bucket_bits, text_count, min_share)
        return vectors.append_column("sketch", sketch(vectors))

    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    # Sort so that a retried task builds the same blocks, consistent with output already read from its first attempt.
    messages = (
        texts_df.select("node", "text")
        .sortWithinPartitions("node")
        .mapInArrow(emit_messages, schema)
    )
    responses = messages.groupBy("bucket").applyInArrow(_reduce_bucket, schema)
    return responses.groupBy("block").applyInArrow(build_vectors, VECTOR_SCHEMA)
