"""Per-document word, symbol and repetition counts used as inputs to quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardset.llm.frames import add_text_columns, sanitise_text
from wardset.llm.texts import Ragged, TextBlock, is_space, mix64, window_hashes

# Characters that are common in markup, menus and spam but rare in prose.
SYMBOLS = b"#*$%&|<>"

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def count_text_features(
    docs: DataFrame, text_col: str = "text", window: int = 8
) -> DataFrame:
    """Add five count columns to ``docs``. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: the word count and total word length in code points
    - ``n_symbols``: occurrences of characters in ``SYMBOLS``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by an n-gram of ``window`` words that repeats in the text

    All counts are 0 for null or blank text, and duplicate rows get identical counts. Lines and
    n-grams are compared by 64-bit hash. No shuffle is required.
    """
    if window < 1:
        raise ValueError("window must be at least 1")

    def compute_counts(texts: pa.Array) -> list:
        block = TextBlock(texts)
        space_mask = is_space(block.data)
        starts, ends = block.runs(~space_mask)
        words = block.hashes(starts, ends)
        # Add 1 to offset the newline that TextBlock appends to each text.
        word_chars = pc.utf8_length(texts).to_numpy() + 1 - block.count(space_mask)
        symbol_counts = block.count(np.isin(block.data, list(SYMBOLS), kind="table"))
        repeat_counts = _count_duplicate_lines(block, starts), _count_repeated_words(
            words, window
        )
        return [words.sizes, word_chars, symbol_counts, *repeat_counts]

    return add_text_columns(
        docs, compute_counts, _COUNTS_SCHEMA, sanitise_text(text_col)
    )


def _count_duplicate_lines(block: TextBlock, word_starts: np.ndarray) -> np.ndarray:
    starts, ends = block.runs(block.data != ord("\n"))
    has_word = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    line_hashes = block.hashes(starts[has_word], ends[has_word])
    return line_hashes.sizes - line_hashes.distinct()[0].sizes


def _count_repeated_words(words: Ragged, window: int) -> np.ndarray:
    starts = np.flatnonzero(
        words.places + window <= np.repeat(words.sizes, words.sizes)
    )
    salted_hashes = window_hashes(words.values, window) + mix64(
        words.rows.astype(np.uint64)
    )
    _, inverse, counts = np.unique(
        salted_hashes[starts], return_inverse=True, return_counts=True
    )
    repeat_starts = starts[counts[inverse] > 1]
    return words.holding(words.covered(repeat_starts, repeat_starts + window)).reduce(
        dtype=np.int64
    )
