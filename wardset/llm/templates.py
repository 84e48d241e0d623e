"""Normalise texts into templates with typed slots for numbers, names and units."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardset.llm.texts import (
    DIGIT,
    LETTER,
    UNSPACED,
    UPPER,
    Ragged,
    TextBlock,
    find_sorted,
    window_hashes,
)

WORD, NUMBER, NAME, UNIT = range(4)

# Windows with fewer plain (non-slot) words match too many texts to be useful as templates.
MIN_PLAIN_WORDS = 3

# English number words and Chinese numerals.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
    零 一 二 两 三 四 五 六 七 八 九 十 百 千 万 亿
"""

# Units of length, area, mass, volume, time, currency, etc. Plurals in -s map to the singular.
_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre mm cm km
    inch foot yard mile ft mph acre hectare
    milligram gram kilogram ton tonne ounce pound mg kg oz lb
    milliliter millilitre liter litre cup pint quart gallon ml
    second minute hour day week month year sec min hr
    cent dollar euro yen rupee peso usd eur gbp
    percent degree celsius fahrenheit kelvin joule calorie watt kilowatt volt ampere ohm hertz
    byte kilobyte megabyte gigabyte kb mb gb
"""
_IRREGULAR_PLURALS = {"inches": "inch", "feet": "foot"}

# Letters and Chinese characters that are treated as units only after a number.
_UNIT_LETTERS = "m g l s h 米 克 吨 升 秒 天 周 年 元"

# Common sentence-initial words, which are not treated as names when capitalised.
_COMMON_WORDS = """
    a an the this that these those each every all some no
    i you he she it we they my your his her its our their there
    what which who whom whose when where why how
    is are was were do does did has have had can could would should
    if then and but or so as after before while since because
    at by for from in of on to with
    find compute calculate solve convert determine explain suppose assume given let
"""


class Tokens(NamedTuple):
    """Tokens for a slice of texts, with each token's value hash, kind and unspaced-script flag."""

    values: Ragged
    kinds: np.ndarray
    is_unspaced: np.ndarray

    def per_word(self) -> np.ndarray:
        """Return tokens per word for each text. Two unspaced-script letters count as one word."""
        n_unspaced = self.values.holding(self.is_unspaced).reduce(dtype=np.int64)
        return self.values.sizes / np.maximum(self.values.sizes - n_unspaced / 2, 0.5)

    def slots(self, starts: np.ndarray, width: int, kinds: list[int]) -> pa.ListArray:
        """Return the slot values of the given ``kinds`` for each window."""
        indices = starts[:, None] + np.arange(width)
        mask = np.isin(self.kinds[indices], kinds)
        values = self.values.values[indices[mask]].view(np.int64)
        return Ragged.of_sizes(values, mask.sum(axis=1)).to_arrow()


class Windows(NamedTuple):
    """Token windows for one width and view, with each window's start index and hash key."""

    tokens: Tokens
    is_template: bool
    width: int
    firsts: np.ndarray
    keys: np.ndarray


class Canonicaliser:
    """Tokenise texts into lowercase words and numbers, ignoring punctuation and whitespace.

    In scripts without spaces between words, such as Chinese and Thai, each letter is a token.
    """

    def __init__(self):
        units = {unit + suffix: unit for unit in _UNITS.split() for suffix in ("", "s")}
        entries = [(word, WORD, word) for word in _COMMON_WORDS.split()]
        entries += [(word, NUMBER, word) for word in _NUMBER_WORDS.split()]
        entries += [
            (word, UNIT, unit) for word, unit in (units | _IRREGULAR_PLURALS).items()
        ]
        words, kinds, lemmas = zip(*entries)
        order = np.argsort(_hash_words(words))
        self._words = _hash_words(words)[order]
        self._meanings = _hash_words(lemmas)[order]
        self._kinds = np.array(kinds, np.uint8)[order]
        self._unit_letters = _hash_words(_UNIT_LETTERS.split())

    def views(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Return the verbatim and template tokenisations of the texts.

        In a template, number words and tokens starting with a digit are tagged ``NUMBER``, known
        units ``UNIT``, and other capitalised words ``NAME``. Consecutive names separated by at most
        one space or hyphen are merged into a single slot, as are consecutive numbers.
        """
        block = TextBlock(texts)
        lower = TextBlock(pc.utf8_lower(texts))
        starts, ends = _token_spans(block)
        if np.array_equal(block.data & 0xC0 == 0x80, lower.data & 0xC0 == 0x80):
            words = lower.hashes(starts, ends)
        else:
            # Lowercasing changes the UTF-8 byte length of a few letters, so remap the offsets.
            before, after = (
                np.flatnonzero(b.data & 0xC0 != 0x80) for b in (block, lower)
            )
            words = lower.hashes(
                *(after[np.searchsorted(before, pos)] for pos in (starts, ends))
            )

        values = words.values.copy()
        start_flags = block.classes[starts]
        kinds = np.select(
            [start_flags & DIGIT > 0, start_flags & UPPER > 0], [NUMBER, NAME], WORD
        )
        vocab_ids = find_sorted(self._words, values)
        known = np.flatnonzero(vocab_ids < len(self._words))
        kinds[known], values[known] = (
            self._kinds[vocab_ids[known]],
            self._meanings[vocab_ids[known]],
        )

        separators = block.data[starts - 1]
        is_adjacent = (starts == np.roll(ends, 1) + 1) & (
            (separators == ord(" ")) | (separators == ord("-"))
        )
        prev_kinds = np.where(
            is_adjacent | (starts == np.roll(ends, 1)), np.roll(kinds, 1), WORD
        )
        after_number = np.flatnonzero(prev_kinds == NUMBER)
        kinds[after_number[np.isin(values[after_number], self._unit_letters)]] = UNIT
        group_starts = np.flatnonzero(
            (kinds != prev_kinds) | (kinds == WORD) | (kinds == UNIT)
        )
        merged = Ragged(
            np.add.reduceat(values, group_starts),
            np.searchsorted(group_starts, words.bounds),
        )
        is_unspaced = start_flags & UNSPACED > 0
        verbatim = Tokens(words, np.full(len(values), WORD, np.uint8), is_unspaced)
        return verbatim, Tokens(merged, kinds[group_starts], is_unspaced[group_starts])

    def windows(
        self, texts: pa.Array, widths: list[int], predicate: Callable[..., np.ndarray]
    ) -> Iterator[Windows]:
        """Yield the windows from both views that satisfy ``predicate(keys, width, tokens)``."""
        for is_template, tokens in zip((False, True), self.views(texts)):
            is_word = tokens.kinds == WORD
            symbols = np.where(
                is_word, tokens.values.values, tokens.kinds.astype(np.uint64)
            )
            for width in widths:
                keys = window_hashes(symbols + is_template, width)
                starts = np.flatnonzero(predicate(keys, width, tokens))
                bounds = tokens.values.bounds
                starts = starts[
                    starts + width <= bounds[np.searchsorted(bounds, starts, "right")]
                ]
                if is_template:
                    word_counts = is_word[starts[:, None] + np.arange(width)].sum(
                        axis=1
                    )
                    starts = starts[word_counts >= MIN_PLAIN_WORDS]
                yield Windows(tokens, is_template, width, starts, keys[starts])


def _token_spans(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte spans of alphanumeric tokens, including points and commas between digits."""
    in_token = block.having(LETTER | DIGIT)
    is_digit = block.having(DIGIT)
    between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    in_token[between_digits[np.isin(block.data[between_digits], list(b".,"))]] = True
    starts, ends = block.runs(in_token)
    unspaced_offsets = np.flatnonzero(block.having(UNSPACED))
    edges = np.union1d(unspaced_offsets, unspaced_offsets + 1)
    splits = edges[
        (block.data[edges] & 0xC0 != 0x80) & in_token[edges] & in_token[edges - 1]
    ]
    return tuple(
        np.insert(pos, np.searchsorted(pos, splits), splits) for pos in (starts, ends)
    )


def _hash_words(words: Sequence[str]) -> np.ndarray:
    return TextBlock(pa.array(words)).words().values
