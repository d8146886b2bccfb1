"""NumPy helpers for working on a whole batch of texts or vectors at once inside a task."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of consecutive pieces of these lengths starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces of these lengths, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sums of consecutive pieces of integers; 0 for an empty piece."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the stretches in which the mask is true."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items in slices whose sizes sum to at most ``limit``. A larger item is a slice of its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Probabilities in proportion to the exponentials along the axis."""
    odds = np.exp(logits - logits.max(axis, keepdims=True))
    return odds / odds.sum(axis, keepdims=True)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Consecutive pieces of the values as an Arrow column of lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and lengths of an Arrow column of lists of numbers. A null list is empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix of doubles, cut or filled with zeros to the width."""
    values, lengths = from_list_array(vectors)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(lengths_to_offsets(lengths)[:-1], np.minimum(lengths, width))
    ]
    return matrix


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow column of strings without nulls, and the offsets of the strings in them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class RollingHash:
    """A 64-bit hash of any slice of a sequence of integers in constant time, from polynomial prefix sums."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            np.full(len(values), _HASH_BASE, np.uint64).cumprod() * values,
            out=self._sums[1:],
        )
        self._inverse_powers = np.full(
            len(values) + 1, _INVERSE_HASH_BASE, np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


class CodePointArray:
    """Texts as one array of code points, with a line feed before, between and after them."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self._present = np.flatnonzero(np.bincount(self.codes))

    def map(self, function: Callable[[str], int], dtype: type) -> np.ndarray:
        """The function's value at every position. It is called once for each distinct character."""
        table = np.zeros(self._present[-1] + 1, dtype)
        table[self._present] = [function(chr(code)) for code in self._present]
        return table[self.codes]

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending positions lie in each text."""
        return np.diff(np.searchsorted(positions, self.text_starts))


class TokenizedWords(CodePointArray):
    """The runs of letters, marks and digits in texts, with hashes that ignore case."""

    def __init__(self, texts: Sequence[str]) -> None:
        super().__init__(texts)
        self.starts, self.ends = runs(
            self.map(lambda char: unicodedata.category(char)[0] in "LMN", bool)
        )
        self.hash_of = RollingHash(
            self.map(lambda char: ord(char.lower()[0]) + 1, np.uint64)
        )
        self.hashes = self.hash_of(self.starts, self.ends)
        self.per_text = self.count_per_text(self.starts)
