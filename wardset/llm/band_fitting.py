"""Fit compression bands to a corpus that compresses differently from prose, such as code or logs.

Compression ratios of every full text and chunk are aggregated into one histogram per octave (log2
size bucket). Each octave's band is derived from its quartiles, as in Tukey's fences, so outliers
cannot widen it much unless they make up a quarter of the texts on one side.
"""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardset.llm.compression import CompressionBands, characters_per_byte
from wardset.llm.frames import flat_map_texts, sanitise_text
from wardset.llm.texts import TextBlock

# Ratios are binned in thousandths. They stay below 16 and texts are under 2 ** 31 bytes, so the
# histograms have at most about a million rows, and in practice a few thousand.
_HISTOGRAM_RESOLUTION = 1_000


def fit_compression_bands(
    docs: DataFrame,
    text_col: str = "text",
    base_bands: CompressionBands = CompressionBands(),
    iqr_multiplier: float = 3.0,
    min_margin: float = 0.15,
    min_texts: int = 50,
) -> CompressionBands:
    """Return ``base_bands`` with limits fitted to ``docs``, without sampling or truncation.

    Each band extends beyond the quartiles by ``iqr_multiplier`` times the interquartile range, and
    by at least ``min_margin`` times the median. Octaves with fewer than ``min_texts`` distinct
    texts and chunks use the nearest fitted band. Sizes below a quarter of the smallest fitted size
    keep the upper limits of ``base_bands``, since frame header overhead matters more for them.

    Texts and chunks are deduplicated, so duplicate rows have no effect. Null and empty texts are
    ignored. If no octave has enough data, as with empty input, ``base_bands`` is returned as is.
    """
    if min(iqr_multiplier, min_margin) < 0:
        raise ValueError("spreads and min_margin must not be negative")

    def compute_fences(counts: dict[int, int]) -> tuple[float, float]:
        q1, median, q3 = _compute_quartiles(counts)
        margin = max(iqr_multiplier * (q3 - q1), min_margin * median)
        return (
            max(q1 - margin, 0) / _HISTOGRAM_RESOLUTION,
            (q3 + margin) / _HISTOGRAM_RESOLUTION,
        )

    fitted_limits = [
        (
            1 << octave,
            compute_fences(histograms["per_character"])[0],
            compute_fences(histograms["per_byte"])[1],
        )
        for octave, histograms in sorted(
            _compute_histograms(docs, text_col, base_bands).items()
        )
        if sum(histograms["per_byte"].values()) >= min_texts
    ]
    if not fitted_limits:
        return base_bands
    min_fitted_size, fitted_low, fitted_high = fitted_limits[0]
    short_text_limits = [
        (size, min(low, fitted_low), max(high, fitted_high))
        for size, low, high in base_bands.limits
        if 4 * size <= min_fitted_size
    ]
    return replace(base_bands, limits=(*short_text_limits, *fitted_limits))


def _compute_histograms(
    docs: DataFrame, text_col: str, bands: CompressionBands
) -> dict:
    """Count distinct texts and chunks by octave, ratio type and histogram bin."""

    def compute_ratios(batch: pa.RecordBatch) -> list:
        block = TextBlock(batch["text"])
        starts = block.offsets[:-1]
        ends = block.offsets[1:] - 1
        chunks, chunk_starts, chunk_ends = bands.chunks(starts, ends)
        # A single-chunk text is already covered by its chunk.
        is_multi_chunk = chunks.sizes > 1
        starts = np.append(chunk_starts, starts[is_multi_chunk])
        ends = np.append(chunk_ends, ends[is_multi_chunk])
        per_byte = (
            _HISTOGRAM_RESOLUTION
            * bands.packed_sizes(block, starts, ends)
            / (ends - starts)
        )
        metrics = (
            np.log2(ends - starts),
            per_byte,
            per_byte / characters_per_byte(block, starts, ends),
        )
        hashes = block.hashes(starts, ends).values.view(np.int64)
        return [hashes, *np.rint(metrics).astype(np.int32)]

    schema = "hash long, octave int, per_byte int, per_character int"
    ratios = flat_map_texts(
        docs.select(sanitise_text(text_col).alias("text")), compute_ratios, schema
    )
    bins = ratios.distinct().unpivot(
        "octave", ["per_byte", "per_character"], "kind", "step"
    )
    histograms = defaultdict(lambda: defaultdict(dict))
    for octave, ratio_type, bin_index, count in (
        bins.groupBy(bins.columns).count().collect()
    ):
        histograms[octave][ratio_type][bin_index] = count
    return histograms


def _compute_quartiles(counts: dict[int, int]) -> list[int]:
    """Return the first bins at which the cumulative count reaches 25%, 50% and 75% of the total."""
    bins, frequencies = np.array(sorted(counts.items())).T
    return bins[
        np.searchsorted(4 * frequencies.cumsum(), frequencies.sum() * np.arange(1, 4))
    ].tolist()
