"""Count n-grams in toxic and non-toxic texts and weight them by class association."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, explode, expr, greatest, lit

from wardset.llm.frames import flat_map_texts_chunked, flat_map_texts
from wardset.llm.kneser_ney import CLASSES
from wardset.llm.texts import Ragged, TextBlock, mix64
from wardset.operators.bloom import BloomFilter
from wardset.operators.joins import lookup_join, union_all
from wardset.sources.sizes import estimated_bytes
from wardset.sources.workspace import SaveFn

# Key of the zero-length n-gram, which is the context of every unigram.
EMPTY_NGRAM_KEY = 0

# Start-of-text and end-of-text tokens.
_BOUNDARY_TOKENS = np.array([1, 2], np.uint64)

# Stored bytes of text per key range, so about a million n-grams are aggregated at a time.
_BYTES_PER_RANGE = 1 << 20

Test = Callable[[np.ndarray], np.ndarray]


def compute_ngram_keys(texts: pa.Array, order: int) -> Ragged:
    """Return the hash keys of the n-grams ending at each token, including boundary tokens.

    There is one row per token. Column k holds the key of the (k + 1)-gram, or ``EMPTY_NGRAM_KEY``
    if that n-gram would start before the text.
    """
    words = TextBlock(pc.utf8_lower(texts)).terms()
    boundary_indices = np.repeat(words.bounds, 2)[1:-1]
    tokens = np.insert(
        words.values, boundary_indices, np.tile(_BOUNDARY_TOKENS, len(texts))
    )
    keys = Ragged.of_sizes(np.empty((len(tokens), order), np.uint64), words.sizes + 2)
    positions = keys.places
    hashes = np.zeros_like(tokens)
    for column in range(order):
        hashes = mix64(np.roll(hashes, 1) + tokens) * (positions >= column)
        keys.values[:, column] = hashes
    return keys


def count_selected_ngrams(
    texts: pa.Array, order: int, is_selected: Test
) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct selected n-grams and counts, with ``EMPTY_NGRAM_KEY`` first."""
    keys = compute_ngram_keys(texts, order)
    flat = Ragged(keys.values.ravel(), keys.bounds * order)
    ngrams, counts = flat.where(
        is_selected(flat.values) & (flat.values != EMPTY_NGRAM_KEY)
    ).distinct()
    starts = ngrams.bounds[:-1]
    with_empty = np.insert(ngrams.values.view(np.int64), starts, EMPTY_NGRAM_KEY)
    return Ragged.of_sizes(with_empty, ngrams.sizes + 1), np.insert(
        counts, starts, keys.sizes - 1
    )


def build_weighted_ngrams(
    examples: DataFrame,
    class_sizes: tuple[int, int],
    order: int,
    min_evidence: float,
    min_factor: float,
    save: SaveFn,
) -> DataFrame:
    """Build the weighted n-gram table for ``kneser_ney.estimate_ngram_models``.

    ``examples`` is a materialised table of ``label`` and ``text``, and ``class_sizes`` holds the
    non-toxic and toxic text counts. An n-gram's ``trust`` weight rises from 0 to 1 as its evidence
    exceeds ``min_evidence`` plus the evidence inherited from its context or suffix.
    """
    levels = []
    for length in range(1, order + 1):
        is_candidate = BloomFilter(levels[-1], col("gram")).tester() if levels else None
        levels.append(
            save(
                _compute_ngram_evidence(
                    examples,
                    length,
                    is_candidate,
                    class_sizes,
                    min_evidence,
                    min_factor,
                )
            )
        )
    significant = save(union_all(levels).where(F.abs("evidence") > min_evidence))
    ngrams = _build_ngram_metadata(
        examples, order, BloomFilter(significant, col("gram")).tester()
    )
    for join_key in ("gram", "context", "suffix"):
        ngrams = lookup_join(
            ngrams, significant.toDF(join_key, f"of_{join_key}"), [join_key]
        )
    inherited = "greatest(sign(of_gram) * of_context, sign(of_gram) * of_suffix, 0)"
    excess_evidence = greatest(
        expr(f"abs(of_gram) - {inherited}") - min_evidence, lit(0.0)
    )
    weight = (1 - exp(-excess_evidence / 2)).alias("trust")
    ngrams = save(ngrams.select("length", "gram", "context", "suffix", weight))

    required_keys = ngrams.select(explode(array("gram", "context")).alias("gram"))
    counts = save(
        _count_ngrams_by_class(
            examples, order, BloomFilter(required_keys, col("gram")).tester()
        )
    )
    for join_key, prefix in (("gram", "seen"), ("context", "context")):
        ngrams = lookup_join(
            ngrams,
            counts.toDF(join_key, *(f"{prefix}_{name}" for name in CLASSES)),
            [join_key],
        )
    return save(ngrams)


def evidence(
    doc_freqs: np.ndarray, class_sizes: tuple[int, int], min_factor: float
) -> np.ndarray:
    """Return the G statistic for an n-gram being over ``min_factor`` times as common in one class.

    ``doc_freqs`` has one row per class with each n-gram's document frequency. The result is
    positive for the toxic class and negative for the non-toxic class. An n-gram found in only one
    text scores zero, however rare that text's class is.
    """
    totals = doc_freqs.sum(axis=0)
    result = np.zeros(doc_freqs.shape[1])
    for label, sign in enumerate((-1, 1)):
        expected_share = (
            min_factor
            * class_sizes[label]
            / (min_factor * class_sizes[label] + class_sizes[1 - label])
        )
        above = np.flatnonzero(
            doc_freqs[label] > np.maximum(expected_share * totals, 1)
        )
        for observed, share in (doc_freqs[label, above], expected_share), (
            doc_freqs[1 - label, above],
            1 - expected_share,
        ):
            result[above] += (
                2
                * sign
                * observed
                * np.log(np.maximum(observed, 1) / (share * totals[above]))
            )
    return result


def _compute_ngram_evidence(
    examples: DataFrame,
    length: int,
    is_candidate: Test | None,
    class_sizes: tuple[int, int],
    min_evidence: float,
    min_factor: float,
) -> DataFrame:
    """Score the n-grams of one length that are frequent enough to possibly exceed ``min_evidence``.

    An n-gram's document frequency in a class cannot exceed that of its context or suffix. It is
    therefore pruned unless both are in the result for ``length - 1``, which ``is_candidate`` tests.

    Most n-grams occur once, so one row each would be larger than the input. They are shuffled as
    arrays instead, one per key range, with positive counts for toxic texts and negative counts for
    non-toxic texts.
    """
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(
        math.ceil(estimated_bytes(examples) / _BYTES_PER_RANGE), parallelism
    )

    def pack_by_range(batch: pa.RecordBatch) -> Iterator[list]:
        for label in pc.unique(batch["label"]).to_pylist():
            keys = compute_ngram_keys(
                batch["text"].filter(pc.equal(batch["label"], label)), length
            )
            mask = keys.values[:, -1] != EMPTY_NGRAM_KEY
            if is_candidate:
                suffix_mask = is_candidate(np.ascontiguousarray(keys.values[:, -2]))
                mask &= suffix_mask & np.roll(suffix_mask, 1)
            per_text = keys.holding(keys.values[:, -1]).where(mask).distinct()[0]
            ngrams, doc_freqs = np.unique(per_text.values, return_counts=True)
            range_ids, range_sizes = np.unique(
                (ngrams >> 32) * num_ranges >> 32, return_counts=True
            )
            columns = ngrams.view(np.int64), (doc_freqs * (2 * label - 1)).astype(
                np.int16
            )
            yield [
                range_ids.view(np.int64),
                *(Ragged.of_sizes(c, range_sizes).to_arrow() for c in columns),
            ]

    def score_range(group: pa.Table) -> pa.Table:
        ngrams, inverse = np.unique(
            Ragged.from_arrow(group["grams"]).values, return_inverse=True
        )
        signed_counts = Ragged.from_arrow(group["texts"]).values
        doc_freqs = np.array(
            [
                np.bincount(inverse, np.maximum(sign * signed_counts, 0))
                for sign in (-1, 1)
            ]
        )
        evidence_bounds = (
            evidence(doc_freqs * class_mask[:, None], class_sizes, min_factor)
            for class_mask in np.eye(2)
        )
        scored = pa.table(
            {"gram": ngrams, "evidence": evidence(doc_freqs, class_sizes, min_factor)}
        )
        return scored.filter(np.maximum(*map(np.abs, evidence_bounds)) > min_evidence)

    packed = flat_map_texts_chunked(
        examples, pack_by_range, "range long, grams array<long>, texts array<short>"
    )
    by_range = packed.repartition(num_ranges, "range").groupBy("range")
    return by_range.applyInArrow(score_range, "gram long, evidence double")


def _build_ngram_metadata(
    examples: DataFrame, order: int, is_selected: Test
) -> DataFrame:
    """Return the selected n-grams and their suffixes, each with its length, context and suffix."""

    def extract_metadata(batch: pa.RecordBatch) -> Iterator[list]:
        keys = compute_ngram_keys(batch["text"], order)
        mask = np.zeros(len(keys.values), bool)
        padded = np.pad(
            keys.values, [(0, 0), (1, 0)], constant_values=EMPTY_NGRAM_KEY
        ).view(np.int64)
        for length in range(order, 0, -1):
            ngrams = np.ascontiguousarray(keys.values[:, length - 1])
            mask |= (
                is_selected(ngrams) & (ngrams != EMPTY_NGRAM_KEY) & (keys.places > 0)
            )
            idx = np.flatnonzero(mask)
            key_columns = (
                padded[idx, length],
                padded[idx - 1, length - 1],
                padded[idx, length - 1],
            )
            yield [np.full(len(idx), length), *key_columns]

    schema = "length long, gram long, context long, suffix long"
    return flat_map_texts_chunked(examples, extract_metadata, schema).distinct()


def _count_ngrams_by_class(
    examples: DataFrame, order: int, is_selected: Test
) -> DataFrame:
    """Count the occurrences of each selected n-gram per class."""

    def count_batch(batch: pa.RecordBatch) -> list:
        ngrams, counts = count_selected_ngrams(batch["text"], order, is_selected)
        toxic_counts = counts * np.repeat(batch["label"].to_numpy(), ngrams.sizes)
        return [ngrams.values, counts - toxic_counts, toxic_counts]

    per_text = flat_map_texts(
        examples, count_batch, "gram long, ordinary long, toxic long"
    )
    return per_text.groupBy("gram").agg(*(F.sum(name).alias(name) for name in CLASSES))
