"""Detect credentials in text using known patterns and the tokenizer compression ratio."""

import base64
import os
import re
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardset.llm.frames import add_text_columns, sanitise_text

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maps each kind of secret to (regex that captures the secret, minimum secret length).
KNOWN_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM = "random"

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"

# Common false positives: strings that tokenize poorly but are not secrets.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?:0x)? (?i: [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56}     # MD5, SHA-1 and SHA-2 digests
                 | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128} )
    | (?:md5|sha1|sha256|sha384|sha512) - .+                      # digests that name their kind
    | (?:.*[/_-])? (?i: [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12} )   # UUIDs
    | [0-7] [0-9A-HJKMNP-TV-Z]{25}                                # ULIDs
    | [A-Za-z]{0,8} [0-9+/_-]+ (?:T[0-9]+Z?)?                     # numbers, dates, serial codes
    | [/_-]* (?: (?:[A-Z]?[a-z]+|[A-Z]+|[0-9]) [0-9]* [/_-]+ )++  # paths and snake_case names
      (?:[A-Z]?[a-z]+|[A-Z]+)? [0-9]*
    | [a-z]* (?:[A-Z][a-z]{2,}){2,} [0-9]*                        # camelCase names
    """,
    re.VERBOSE,
)

_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Typical vowel ratio of out-of-vocabulary words. Random letters have about half this ratio.
_VOWELS, _WORDLIKE_VOWEL_SHARE = "aeiou", 0.4


@dataclass(frozen=True)
class _SecretScanner:
    vocabulary: bytes
    min_length: int
    max_chars_per_token: float
    known: frozenset[str]
    with_names: bool

    @cached_property
    def _tokenize(self) -> Callable[[str], list[int]]:
        import tiktoken

        entries = (line.split() for line in self.vocabulary.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "secret scan",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ).encode_ordinary

    def __call__(self, texts: pa.Array) -> list:
        findings = [[] for _ in range(len(texts))]
        reported = set()
        for kind, (pattern, min_secret_length) in KNOWN_PATTERNS.items():
            for row, match in _iter_matches(texts, pattern):
                if len(match[1]) >= min_secret_length:
                    findings[row].append(
                        (kind, *match.span(0 if self.with_names else 1))
                    )
                    reported.add((row, *match.span(1)))
        for row, match in _iter_matches(
            texts, f"({_KEY_CHARACTER}{{{self.min_length},}})=?=?"
        ):
            if (row, *match.span()) not in reported and self._is_random(match[1]):
                findings[row].append((RANDOM, *match.span()))
        return [[sorted(spans, key=lambda span: span[1]) for spans in findings]]

    def _is_random(self, candidate: str) -> bool:
        if candidate in self.known or _ALLOWLIST_PATTERN.fullmatch(candidate):
            return False
        if _WORD_PATTERN.fullmatch(candidate):
            # Lowercase first, since even ordinary words tokenize poorly in uppercase.
            candidate = candidate.lower()
            if sum(map(candidate.count, _VOWELS)) >= _WORDLIKE_VOWEL_SHARE * len(
                candidate
            ):
                return False
        # BPE merging takes quadratic time, so tokenize long strings in chunks.
        chunks = (
            candidate[start : start + 512] for start in range(0, len(candidate), 512)
        )
        num_tokens = sum(len(self._tokenize(chunk)) for chunk in chunks)
        return len(candidate) < self.max_chars_per_token * num_tokens


def scan_secrets(
    docs: DataFrame,
    text_col: str = "text",
    vocabulary: str | None = None,
    min_length: int = 16,
    max_chars_per_token: float = 2.0,
    known: Collection[str] = (),
    with_names: bool = False,
) -> DataFrame:
    """Return ``docs`` with a ``secrets`` array of findings (``kind``, ``start`` and ``end``).

    Offsets are zero-based code point positions, and ends are exclusive. A span covers only the
    secret or, with ``with_names``, the whole match including the name it is assigned to. Spans are
    sorted by start, then in ``KNOWN_PATTERNS`` order. Spans of different kinds may overlap. Null and
    empty texts get an empty array, and duplicate rows get identical findings.

    A tokenizer has long tokens for natural language and code, but not for random keys. Any sequence
    of at least ``min_length`` key characters with fewer than ``max_chars_per_token`` characters per
    token is therefore also reported as ``random``. Digests, UUIDs, numbers, code identifiers and the
    strings in ``known`` are exempt from this check. Alphabetic strings of any length that are cased
    like a word are lowercased first, and are exempt if they have a word-like vowel ratio.

    ``vocabulary`` is the path to a tiktoken rank file on the driver, and defaults to
    ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``. The scan requires no shuffle.
    """
    if vocabulary is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Pass the path of a tiktoken vocabulary, or set TOKENIZER_DIR"
            )
        vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    allowlist = frozenset(value.rstrip("=") for value in known)
    vocabulary_bytes = Path(vocabulary).read_bytes()
    scanner = _SecretScanner(
        vocabulary_bytes, min_length, max_chars_per_token, allowlist, with_names
    )
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return add_text_columns(docs, scanner, schema, sanitise_text(text_col))


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, using Arrow's regex engine to skip texts with no match."""
    has_match = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(has_match).tolist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match
