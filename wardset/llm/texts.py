"""Vectorised NumPy views of Arrow text batches, avoiding per-word Python loops in tasks."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 1
LETTER = 2
UPPER = 4
DIGIT = 8
UNSPACED = 16

# Half-open Unicode ranges of scripts written without spaces between words.
_UNSPACED_BLOCKS = (
    (0x0E00, 0x10A0),  # Thai, Lao, Tibetan and Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x3005, 0x3100),  # Japanese kana
    (0x3400, 0xA000),  # CJK ideographs
    (0xF900, 0xFB00),  # CJK compatibility ideographs
    (0xFF66, 0xFFA0),  # Half-width kana
    (0x20000, 0x32400),  # Supplementary CJK ideographs
)

_SLICE_BYTES = 1 << 19
_BYTES_PER_ROW = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """A ragged array with one list per text. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def counting(cls, sizes: np.ndarray) -> "Ragged":
        """Build a ragged array whose row ``i`` is ``range(sizes[i])``."""
        ragged = cls.of_sizes(np.arange(sizes.sum()), sizes)
        return ragged.holding(ragged.places)

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        sizes = pc.list_value_length(lists).to_numpy()
        return cls.of_sizes(pc.list_flatten(lists).to_numpy(), sizes)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same row bounds and the given ``values``."""
        return Ragged(values, self.bounds)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the ``values`` within the given index ranges, which may overlap."""
        deltas = np.zeros(len(self.values) + 1, np.int32)
        np.add.at(deltas, starts, 1)
        np.add.at(deltas, ends, -1)
        return np.cumsum(deltas[:-1], dtype=np.int32) > 0

    def reduce(
        self, operation: np.ufunc = np.add, dtype: type | None = None
    ) -> np.ndarray:
        """Reduce each row with ``operation`` (sum by default). Empty rows reduce to zero."""
        non_empty = self.sizes > 0
        reduced = operation.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        result = np.zeros((len(non_empty), *reduced.shape[1:]), reduced.dtype)
        result[non_empty] = reduced
        return result

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        starts = np.flatnonzero(is_first)
        return Ragged(
            values[starts[:-1]], np.searchsorted(starts, self.bounds)
        ), np.diff(starts)


class TextBlock:
    """Non-null texts concatenated into one UTF-8 byte array, each terminated by a newline."""

    def __init__(self, texts: pa.Array):
        lines = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        _, offsets, data = lines.buffers()
        self.offsets = np.frombuffer(offsets, np.int32, len(lines) + 1).astype(np.int64)
        self.data = np.frombuffer(data, np.uint8, self.offsets[-1])

    @cached_property
    def classes(self) -> np.ndarray:
        """The character class flags for each byte. Only ASCII whitespace counts as ``SPACE``."""
        ascii_flags = _classify_code_points(np.arange(256, dtype=np.uint32)).tobytes()
        flags = np.frombuffer(bytearray(self.data).translate(ascii_flags), np.uint8)
        non_ascii = np.flatnonzero(self.data > 0x7F)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        flags[non_ascii] = np.repeat(
            _classify_code_points(code_points),
            2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
        )
        return flags

    def having(self, flags: int) -> np.ndarray:
        """Return a mask of the bytes whose character has any of the given ``flags``."""
        return (self.classes & flags) != 0

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of True runs in ``mask``. Newlines must be False."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return edges[0::2], edges[1::2]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> Ragged:
        """Return a 64-bit hash of each non-empty byte range, grouped by text."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        counts = (ends - starts + 7) >> 3
        cum_counts = np.cumsum(counts)
        offsets = np.repeat(starts - 8 * (cum_counts - counts), counts) + 8 * np.arange(
            counts.sum()
        )
        remaining = (np.repeat(ends, counts) - offsets).astype(np.uint64)
        # Shift out bytes past the end; adding the remaining length makes hashes position-dependent.
        chunk_hashes = mix64(
            (uint64_view[offsets] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * _HASH_MULTIPLIER
        )
        sums = np.diff(np.cumsum(chunk_hashes)[cum_counts - 1], prepend=np.uint64(0))
        return Ragged(sums, np.searchsorted(starts, self.offsets))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given byte ranges removed. Ranges may overlap."""
        texts = Ragged(self.data, self.offsets)
        keep_mask = ~texts.covered(starts, ends)
        keep_mask[self.offsets[1:] - 1] = False
        data, bounds = texts.where(keep_mask)
        buffers = pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
        return pa.StringArray.from_buffers(len(bounds) - 1, *buffers)

    def words(self) -> Ragged:
        """Return the hashes of whitespace-delimited words."""
        return self.hashes(*self.runs(~is_space(self.data)))

    def terms(self) -> Ragged:
        """Return the hashes of alphanumeric runs."""
        return self.hashes(*self.runs(self.having(LETTER | DIGIT)))


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch on row boundaries into slices small enough to expand into arrays."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each position, zero-padding at the end."""
    padded = np.concatenate([values, np.zeros(width - 1, np.uint64)])
    hashes = values.copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[offset : offset + len(values)]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or ``len(sorted_keys)`` if not found."""
    if not len(sorted_keys):
        return np.zeros(len(values), np.int64)
    indices = np.searchsorted(sorted_keys, values)
    return np.where(
        sorted_keys.take(indices, mode="clip") == values, indices, len(sorted_keys)
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return whether each byte or code point is ASCII whitespace."""
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    characters = code_points.view("U1")
    flags = SPACE * is_space(code_points) + DIGIT * np.char.isdecimal(characters)
    unspaced = UNSPACED * (
        np.searchsorted(np.ravel(_UNSPACED_BLOCKS), code_points, "right") % 2
    )
    flags += (LETTER + unspaced) * np.char.isalpha(
        characters
    ) + UPPER * np.char.isupper(characters)
    return flags.astype(np.uint8)
