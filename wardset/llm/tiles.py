"""Task-local steps of periodic run detection: generate tiles and find the run fragments in each.

Position i of a text matches for period q if words i and i + q are equal. A run is a contiguous
range of matching positions plus the next q words. Periods are grouped into octaves, the ranges
[2^k, 2^(k+1)). Each octave places boundaries one stride apart, with the stride small enough that
the matching positions of every run in that octave touch a boundary. A tile holds the words needed
to extend matches by one stride on each side of a boundary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardset.llm.texts import Ragged

_NO_WORD = -1


@dataclass(frozen=True)
class RunRule:
    """Run thresholds: at least ``min_words`` words and ``min_repeats`` repetitions of the period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("min_repeats must be at least 2")

    def stride(self, octave: int) -> int:
        """Return a lower bound on a run's match length for periods in ``[octave, 2 * octave)``."""
        return max(self.min_words - 2 * octave + 1, (self.min_repeats - 1) * octave)


class Tiles(NamedTuple):
    """Tiles for one octave, with each tile's row index, boundary word offset and encoded words."""

    octave: int
    rows: np.ndarray
    boundaries: np.ndarray
    words: Ragged


def generate_tiles(texts: pa.Array, rule: RunRule) -> Iterator[Tiles]:
    """Yield tiles for each octave that fits a text, pruning those that cannot contain a fragment."""
    words = _encode_words(texts)
    for exponent in range((int(words.sizes.max()) // rule.min_repeats).bit_length()):
        octave = 1 << exponent
        stride = rule.stride(1 << exponent)
        tile_indices = Ragged.counting(np.maximum(words.sizes - octave, 0) // stride)
        rows = tile_indices.rows
        boundaries = (tile_indices.values + 1) * stride
        flat_boundaries = words.bounds[rows] + boundaries
        ends = words.bounds[rows + 1]
        candidates, divisors = _find_candidate_tiles(
            words.values, flat_boundaries, ends, octave, stride
        )
        starts = flat_boundaries[candidates] - stride
        offsets = Ragged.counting(
            np.minimum(2 * (stride + octave) - 1, ends[candidates] - starts)
        )
        tiles = offsets.holding(words.values[starts[offsets.rows] + offsets.values])
        # If the whole tile has a shorter period, no period in this octave is minimal (Fine and
        # Wilf, 1965). Pruning it avoids reprocessing a long run in every higher octave.
        keep_mask = (divisors >= octave) | ~_has_period(tiles, divisors)
        tiles = Ragged.of_sizes(
            tiles.values[np.repeat(keep_mask, tiles.sizes)], tiles.sizes[keep_mask]
        )
        yield Tiles(
            octave,
            rows[candidates[keep_mask]],
            boundaries[candidates[keep_mask]],
            tiles,
        )


def solve_tile(
    words: list[int], octave: int, stride: int
) -> Iterator[tuple[int, int, int]]:
    """Yield a tile's run fragments as (period, matches before the boundary, matches from it on).

    Computes the Z-function forwards and backwards from the boundary, each in linear time, as in
    Main and Lorentz, "An O(n log n) algorithm for finding all repetitions in a string" (1984).
    """
    max_period = min(2 * octave - 1, len(words) - stride)
    forward = z_function(words[stride:], max_period + 1)
    reversed_words = [
        *words[stride - 1 :: -1],
        _NO_WORD,
        *words[stride + max_period - 1 :: -1],
    ]
    backward = z_function(reversed_words, stride + 2 + max_period - octave)

    def has_shorter_period(period: int) -> bool:
        return any(
            period % d == 0 and d + forward[d] >= period
            for d in range(1, period // 2 + 1)
        )

    for period in range(octave, max_period + 1):
        n_before = backward[stride + 1 + max_period - period]
        n_after = forward[period]
        if n_before + n_after >= stride and not has_shorter_period(period):
            yield period, n_before, min(n_after, stride)


def z_function(values: list[int], count: int) -> list[int]:
    """Return the longest common prefix length of ``values`` and ``values[i:]`` for ``i < count``."""
    size, left, right = len(values), 0, 0
    lengths = [size]
    for shift in range(1, count):
        length = min(lengths[shift - left], right - shift) if shift < right else 0
        while shift + length < size and values[length] == values[shift + length]:
            length += 1
        if shift + length > right:
            left, right = shift, shift + length
        lengths.append(length)
    return lengths


def _encode_words(texts: pa.Array) -> Ragged:
    """Dictionary-encode each text's words as collision-free integer ids."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    sizes = pc.list_value_length(word_lists).to_numpy()
    word_ids = Ragged.of_sizes(words.dictionary_encode().indices.to_numpy(), sizes)
    return word_ids.where(pc.binary_length(words).to_numpy() > 0)


def _find_candidate_tiles(
    words: np.ndarray,
    boundaries: np.ndarray,
    ends: np.ndarray,
    octave: int,
    stride: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of candidate tiles and the GCD of each tile's candidate periods.

    A fragment has at least half a stride of matches on one side of its boundary. Probing a few of
    those positions per period prunes nearly all tiles of ordinary text, with no false negatives.
    """
    periods = Ragged.counting(np.minimum(octave, ends - boundaries - octave + 1))
    tile_indices = periods.rows
    half_stride = (stride + 1) // 2
    distances = np.unique(np.linspace(0, half_stride - 1, 6).astype(int))
    divisors = np.zeros(len(boundaries), np.int64)
    for offsets in (distances, -1 - distances):
        tile = tile_indices
        period = periods.values + octave
        for offset in offsets:
            pos = boundaries[tile] + offset
            is_equal = words.take(pos, mode="clip") == words.take(
                pos + period, mode="clip"
            )
            is_match = is_equal & (pos + period < ends[tile])
            tile, period = tile[is_match], period[is_match]
        np.gcd.at(divisors, tile, period)
    candidates = np.flatnonzero(divisors)
    return candidates, divisors[candidates]


def _has_period(tiles: Ragged, periods: np.ndarray) -> np.ndarray:
    """Return whether each tile is periodic with its corresponding entry in ``periods``."""
    shifts = np.repeat(periods, tiles.sizes)
    lagged = tiles.values.take(np.arange(len(shifts)) - shifts, mode="clip")
    is_mismatch = (tiles.values != lagged) & (tiles.places >= shifts)
    return ~tiles.holding(is_mismatch).reduce(np.logical_or)
