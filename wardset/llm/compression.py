"""Quality rules based on compression ratio, which for natural text depends largely on length.

Text that compresses far better than expected is repetitive, and text that barely compresses is
noise, such as encoded or encrypted data. Compressing a whole text detects repeats at any distance,
but repetitive and noisy sections can cancel out, so each text is also checked in fixed-size chunks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from wardset.llm.frames import add_text_columns, sanitise_text
from wardset.llm.text_counts import count_text_features
from wardset.llm.texts import Ragged, TextBlock

# Rows of (text size in bytes, minimum ratio, maximum ratio) for zstandard compression.
# English prose is near 0.33 + 6 / sqrt(bytes). The minimum is about half of that, and from 1 KB up
# the maximum is below the ratio of Base64. Frame header overhead stops very short texts shrinking.
PROSE_LIMITS = (
    (1, 0.00, 16.0),
    (64, 0.45, 1.25),
    (256, 0.38, 1.00),
    (1_024, 0.29, 0.78),
    (4_096, 0.23, 0.70),
    (16_384, 0.19, 0.67),
    (65_536, 0.16, 0.65),
)

_METRICS_SCHEMA = """
    compression_ratio double, min_ratio double, max_ratio double,
    repetitive_share double, incompressible_share double
"""


@dataclass(frozen=True)
class CompressionBands:
    """Allowed compression ratios by text size.

    ``limits`` has the format of ``PROSE_LIMITS`` and applies to zstandard at ``level``. Bounds are
    interpolated between rows by log size. At most ``max_odd_share`` of a text's bytes may be in
    chunks below the minimum ratio, and the same limit applies separately to those above the maximum.
    """

    limits: tuple[tuple[int, float, float], ...] = PROSE_LIMITS
    level: int = 3
    chunk_bytes: int = 1_024
    max_odd_share: float = 0.3

    def __post_init__(self):
        sizes = [size for size, _, _ in self.limits]
        if (
            not sizes
            or sizes != sorted(set(sizes))
            or min(sizes[0], self.chunk_bytes) < 1
        ):
            raise ValueError(
                "Sizes must be positive, and those of the limits ascending"
            )

    def measure(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's ratio, bounds, and byte shares in chunks below and above bounds."""
        block = TextBlock(texts)
        starts = block.offsets[:-1]
        ends = block.offsets[1:] - 1
        chunks, chunk_starts, chunk_ends = self.chunks(starts, ends)
        ratios, min_ratios, max_ratios = self._ratios(block, chunk_starts, chunk_ends)
        shares = (
            chunks.holding((chunk_ends - chunk_starts) * is_outlier).reduce()
            / np.maximum(ends - starts, 1)
            for is_outlier in (ratios < min_ratios, ratios > max_ratios)
        )
        return [*self._ratios(block, starts, ends), *shares]

    def chunks(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Split each byte range into chunks and return their indices and start and end offsets."""
        chunks = Ragged.counting(-((starts - ends) // self.chunk_bytes))
        chunk_starts = starts[chunks.rows] + chunks.values * self.chunk_bytes
        return (
            chunks,
            chunk_starts,
            np.minimum(chunk_starts + self.chunk_bytes, ends[chunks.rows]),
        )

    def packed_sizes(
        self, block: TextBlock, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the size of each byte range when compressed as a separate zstandard frame."""
        import zstandard

        compress = zstandard.ZstdCompressor(self.level).compress
        data = block.data.data
        return np.array(
            [len(compress(data[a:b])) for a, b in zip(starts.tolist(), ends.tolist())]
        )

    def _ratios(
        self, block: TextBlock, starts: np.ndarray, ends: np.ndarray
    ) -> list[np.ndarray]:
        """Return the compression ratio and its lower and upper bounds for each byte range."""
        compressed_sizes = self.packed_sizes(block, starts, ends)
        sizes = np.maximum(ends - starts, 1)
        knots, *bounds = np.array(self.limits).T
        min_ratios, max_ratios = (
            np.interp(np.log(sizes), np.log(knots), bound) for bound in bounds
        )
        # UTF-8 continuation bytes add little compressed size, so the minimum is per character.
        min_ratios *= characters_per_byte(block, starts, ends)
        return [
            np.where(ends > starts, compressed_sizes / sizes, 1.0),
            min_ratios,
            max_ratios,
        ]


def characters_per_byte(
    block: TextBlock, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the characters per byte of each byte range, counting at least one character each."""
    continuations = np.flatnonzero(block.data & 0xC0 == 0x80)
    char_counts = (
        ends
        - starts
        - (
            np.searchsorted(continuations, ends)
            - np.searchsorted(continuations, starts)
        )
    )
    return np.maximum(char_counts, 1) / np.maximum(ends - starts, 1)


def measure_compression(
    docs: DataFrame,
    text_col: str = "text",
    bands: CompressionBands = CompressionBands(),
) -> DataFrame:
    """Add compression metrics and their allowed bounds to ``docs``, without a shuffle.

    ``compression_ratio`` is the whole text's compressed size divided by its UTF-8 size, and
    ``min_ratio`` and ``max_ratio`` are the inclusive bounds for that size. ``repetitive_share`` and
    ``incompressible_share`` are the fractions of its bytes in chunks below and above their own
    bounds. A null or empty text has a ratio of 1 and no chunks.
    """
    return add_text_columns(
        docs, bands.measure, _METRICS_SCHEMA, sanitise_text(text_col)
    )


def apply_quality_rules(
    docs: DataFrame,
    text_col: str = "text",
    bands: CompressionBands = CompressionBands(),
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add quality flags to ``docs`` based on ``count_text_features`` and ``measure_compression``.

    ``base_failed`` marks texts with fewer than ``min_words`` words, including null and blank texts,
    or with over ``max_repeat_percent`` of their words in repeated windows. ``rejection`` names the
    first failed rule, and ``kept`` is true if all rules pass. The result depends only on each row's
    text, so duplicate rows get the same flags.
    """
    too_short = col("n_words") < min_words
    too_many_repeats = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    rules = {
        "too_short": too_short,
        "repeated_words": too_many_repeats,
        "repetitive": col("compression_ratio") < col("min_ratio"),
        "incompressible": col("compression_ratio") > col("max_ratio"),
        "repetitive_chunks": col("repetitive_share") > bands.max_odd_share,
        "incompressible_chunks": col("incompressible_share") > bands.max_odd_share,
    }
    rejection = coalesce(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return measure_compression(
        count_text_features(docs, text_col), text_col, bands
    ).withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "kept": rejection.isNull(),
            "rejection": rejection,
        }
    )
