"""A size-bounded Bloom filter to prefilter a large table, without a shuffle, before an exact join."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
)

# 128 million bits: the false positive rate is low up to 15 million keys and rises beyond that.
MAX_WORDS, _KEYS_PER_WORD = 1 << 21, 7

# Each key sets three bits in one word. The hash's low bits select the word, and the 6-bit fields
# at these offsets select the bits.
_BIT_FIELDS = (58, 52, 46)


class BloomFilter:
    """A probabilistic set of 64-bit hashes that allows false positives but no false negatives."""

    def __init__(self, df: DataFrame, hashes: Column, max_words: int = MAX_WORDS):
        num_keys = df.count()
        self._size = min(1 << num_keys.bit_length(), 1 << max_words.bit_length() - 1)
        self.is_crowded = num_keys > _KEYS_PER_WORD * self._size
        by_word = df.groupBy(self._word(hashes).alias("_bloom_word"))
        self._words = by_word.agg(bit_or(_bit_mask(hashes)).alias("_bloom_bits"))

    def thin(self, df: DataFrame, hashes: Column) -> DataFrame:
        """Filter ``df`` to rows whose hash may be in the set, without shuffling it."""
        return self._test(df, hashes, "left_semi")

    def split(self, df: DataFrame, hashes: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        return self._test(df, hashes, "left_semi"), self._test(df, hashes, "left_anti")

    def tester(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a vectorized membership test over unsigned hashes for use in Python workers."""
        word_indices, bits = (
            column.to_numpy() for column in self._words.toArrow().columns
        )
        words = np.zeros(self._size, np.uint64)
        words[word_indices] = bits.view(np.uint64)

        def may_contain(hashes: np.ndarray) -> np.ndarray:
            word = words[hashes.view(np.int64) & (len(words) - 1)]
            found = np.ones_like(word)
            for offset in _BIT_FIELDS:
                found &= word >> (hashes >> offset & 63)
            return found == 1

        return may_contain

    def _test(self, df: DataFrame, hashes: Column, how: str) -> DataFrame:
        all_bits_set = bitwise_not("_bloom_bits").bitwiseAND(_bit_mask(hashes)) == 0
        word_matches = self._word(hashes) == col("_bloom_word")
        return df.join(broadcast(self._words), word_matches & all_bits_set, how)

    def _word(self, hashes: Column) -> Column:
        return hashes.bitwiseAND(self._size - 1)


def _bit_mask(hashes: Column) -> Column:
    one, mask = lit(1).cast("long"), lit(0)
    for offset in _BIT_FIELDS:
        bit_index = shiftrightunsigned(hashes, offset).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_index))
    return mask
