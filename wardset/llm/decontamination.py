"""Detect benchmark contamination, including items whose numbers, names or units were changed."""

from collections.abc import Callable, Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    col,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    greatest,
    least,
    min_by,
    row_number,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from wardset.functions.columns import named
from wardset.llm.frames import flat_map_texts, select_id_and_text, join_by_id
from wardset.llm.templates import NAME, NUMBER, UNIT, Canonicaliser, Tokens, Windows
from wardset.operators.bloom import BloomFilter
from wardset.operators.joins import lookup_join
from wardset.sources.workspace import checkpoint_table, scratch_tables

_WINDOWS_SCHEMA = """
    key long, id long, position long, tokens long, per_word double, width long,
    is_template boolean, slots array<long>, names array<long>
"""

# An entry is an item in verbatim or template form. An occurrence is an entry at a document offset.
_ENTRY_KEYS = ["id", "tokens", "is_template"]
_OCCURRENCE_KEYS = ["doc", *_ENTRY_KEYS, "offset"]

_POSITIONS_EXPR = "sequence(position, position + width - 1)"


def match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = 4,
    max_items_per_window: int = 8,
    min_shared_tokens: int = 50,
) -> DataFrame:
    """Return one row per document-item match: both integer ids, ``coverage`` and ``verbatim``.

    Both sides are tokenised verbatim and as templates, with typed slots for numbers, names and
    units. Windows of ``width`` tokens are hash-joined, and hits with the same offset form one
    occurrence. An occurrence matches if it covers ``min_tokens`` tokens or the whole item, and its
    slots are consistent: a value repeated in the item always maps to the same replacement, and
    distinct names stay distinct. ``coverage`` is the fraction of the item covered by the best
    occurrence, and ``verbatim`` is true if that occurrence has the item's original values.

    Text shared by more than ``max_items_per_window`` items, such as an instruction, is treated as
    boilerplate. An occurrence must cover ``min_tokens`` of the item's remaining tokens, or all of
    them, unless it covers the whole item or ``min_shared_tokens``. A shared passage of that length
    is attributed to the smallest item id containing it. Items with the same text or template are
    also deduplicated to their smallest id, so shared text cannot cause a join explosion.

    Case and punctuation are ignored. In unspaced scripts each letter is a token, and two count as
    one towards the thresholds. Rows with a null id are ignored on both sides, as are items shorter
    than ``min_item_tokens`` tokens, which could appear in any prose. Duplicate documents give one
    row. A Bloom filter of the item windows drops nearly all document windows before any shuffle.
    """
    canonicaliser = Canonicaliser()
    items = select_id_and_text(benchmark, item_col, item_text_col).where(
        "id IS NOT NULL"
    )
    items = items.groupBy("text").agg(F.min("id").alias("id"))

    def is_valid_item_window(
        keys: np.ndarray, window_width: int, tokens: Tokens
    ) -> np.ndarray:
        long_enough = tokens.values.sizes >= min_item_tokens * tokens.per_word()
        is_valid = long_enough & (
            np.minimum(tokens.values.sizes, width) == window_width
        )
        return np.repeat(is_valid, tokens.values.sizes)

    with scratch_tables(docs.sparkSession) as save:
        windows = save(
            _extract_windows(
                items, canonicaliser, range(1, width + 1), is_valid_item_window
            )
        )
        deduplicated = _deduplicate_items(windows)
        item_windows = checkpoint_table(
            _mark_shared_windows(deduplicated, windows, max_items_per_window)
        )
    window_kinds = item_windows.select("width", "is_seed").distinct().collect()
    may_match = BloomFilter(item_windows, col("key")).tester()
    texts = select_id_and_text(docs, id_col, text_col).where("id IS NOT NULL")
    widths = {width} | {kind.width for kind in window_kinds}
    doc_windows = _extract_windows(
        texts, canonicaliser, widths, lambda keys, *_: may_match(keys)
    ).selectExpr(
        "key",
        "id AS doc",
        "position AS found_at",
        "slots AS found_slots",
        "names AS found_names",
    )
    has_non_seeds = not all(kind.is_seed for kind in window_kinds)
    hits = (
        _seed_and_extend(doc_windows, item_windows)
        if has_non_seeds
        else _join_windows(doc_windows, item_windows)
    )

    def covers_at_least(positions: Column, min_words: int, cap: Column) -> Column:
        return size(positions) >= least(cap, min_words * col("per_word"))

    covered = col("covered")
    unshared = col("own")
    tokens = col("tokens")
    is_specific = covers_at_least(
        array_intersect(covered, unshared), min_tokens, size(unshared)
    )
    is_match = (
        (size(unshared) > 0)
        & is_specific
        & covers_at_least(covered, min_tokens, tokens)
    )
    # Closely spaced slots fall in no window, so full coverage may be less than the item's length.
    full_coverage = greatest("coverable", least(tokens, min_tokens * col("per_word")))
    return (
        lookup_join(
            _find_consistent_occurrences(hits),
            _summarise_entry_positions(item_windows),
            _ENTRY_KEYS,
            "inner",
        )
        .where(is_match | covers_at_least(covered, min_shared_tokens, full_coverage))
        .groupBy("doc", "id")
        .agg(expr("max((size(covered) / tokens, verbatim)) AS best"))
        .select("doc", "id", "best.*")
        .toDF(id_col, item_col, "coverage", "verbatim")
    )


def flag_contaminated(
    docs: DataFrame, matches: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return the id and a summary of the ``match_benchmark`` results for each row of ``docs``.

    The summary columns are ``contaminated``, ``n_items``, ``n_reparameterised`` (items matched only
    with changed values), the highest ``coverage``, and ``closest_item`` (the smallest item id with
    that coverage). Clean documents and those with a null id get false, zeros and a null item.
    """
    per_document = (
        matches.toDF("id", "item", "coverage", "verbatim")
        .groupBy("id")
        .agg(
            count("*").alias("n_items"),
            count_if(~col("verbatim")).alias("n_reparameterised"),
            F.max("coverage").alias("coverage"),
            min_by("item", struct(-col("coverage"), "item")).alias("closest_item"),
        )
    )
    metric_cols = ["n_items", "n_reparameterised", "coverage"]
    joined = lookup_join(
        docs.select(named(id_col).cast("long").alias("id")), per_document, ["id"]
    )
    return joined.fillna(0, metric_cols).select(
        col("id").alias(id_col),
        expr("n_items > 0 AS contaminated"),
        *metric_cols,
        "closest_item"
    )


def drop_contaminated(
    docs: DataFrame, matches: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Drop the rows of ``docs`` whose id appears in the ``match_benchmark`` results."""
    ids = checkpoint_table(
        matches.toDF("id", "item", "coverage", "verbatim")[["id"]].distinct()
    )
    return join_by_id(docs, id_col, ids, "left_anti")


def _deduplicate_items(windows: DataFrame) -> DataFrame:
    """Keep the windows of the smallest id among items with the same windows and slot pattern."""
    sorted_windows = expr("sort_array(collect_list((position, key, slots))) AS windows")
    entries = (
        windows.groupBy(_ENTRY_KEYS)
        .agg(sorted_windows)
        .withColumn("slots", flatten("windows.slots"))
    )
    fingerprint = expr(
        "xxhash64(windows.key, transform(slots, slot -> array_position(slots, slot)))"
    )
    representatives = entries.groupBy(*_ENTRY_KEYS[1:], fingerprint).agg(
        F.min("id").alias("id")
    )
    return windows.join(representatives, _ENTRY_KEYS, "left_semi")


def _mark_shared_windows(
    windows: DataFrame, all_windows: DataFrame, max_items_per_window: int
) -> DataFrame:
    """Flag windows shared by too many items, and the seed windows to join with documents.

    A shared window is a seed only for the smallest item id containing it, and for items in which
    it is the rarest window.
    """
    key_stats = all_windows.groupBy("key").agg(F.count_distinct("id"), F.min("id"))
    rarity_rank = row_number().over(
        Window.partitionBy(_ENTRY_KEYS).orderBy("sharers", "position")
    )
    is_shared = col("sharers") > max_items_per_window
    is_seed = ~is_shared | (col("id") == col("first")) | (rarity_rank == 1)
    with_stats = lookup_join(
        windows, key_stats.toDF("key", "sharers", "first"), ["key"], "inner"
    )
    marked = with_stats.withColumns({"is_shared": is_shared, "is_seed": is_seed})
    return marked.drop("sharers", "first")


def _join_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    hits = lookup_join(doc_windows, item_windows, ["key"], "inner")
    return hits.withColumn("offset", expr("found_at - position"))


def _seed_and_extend(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Match the seed windows, then match each item's other windows at the seed hits' offsets."""
    doc_windows = checkpoint_table(doc_windows)
    seed_hits = _join_windows(doc_windows, item_windows.where("is_seed"))
    non_seeds = item_windows.where("NOT is_seed")
    candidates = lookup_join(
        seed_hits.select(_OCCURRENCE_KEYS).distinct(), non_seeds, _ENTRY_KEYS, "inner"
    )
    candidates = candidates.withColumn("found_at", expr("offset + position"))
    return seed_hits.unionByName(
        candidates.join(doc_windows, ["doc", "key", "found_at"])
    )


def _find_consistent_occurrences(hits: DataFrame) -> DataFrame:
    """Return the occurrences with consistent slot bindings and their ``covered`` positions."""

    def count_distinct(arrays: Column | str) -> Column:
        return size(_collect_distinct_elements(arrays))

    bindings = zip_with(
        "slots",
        "found_slots",
        lambda item_slot, doc_slot: xxhash64(item_slot, doc_slot),
    )
    consistent = (count_distinct(bindings) == count_distinct("slots")) & (
        count_distinct("found_names") == count_distinct("names")
    )
    aggregates = _collect_distinct_elements(expr(_POSITIONS_EXPR)).alias(
        "covered"
    ), consistent.alias("consistent")
    verbatim = expr("bool_and(slots = found_slots) AS verbatim")
    return hits.groupBy(_OCCURRENCE_KEYS).agg(*aggregates, verbatim).where("consistent")


def _summarise_entry_positions(item_windows: DataFrame) -> DataFrame:
    """Return each entry's ``coverable`` position count and its unshared positions (``own``)."""
    positions = _collect_distinct_elements(expr(_POSITIONS_EXPR))
    shared = _collect_distinct_elements(when(col("is_shared"), expr(_POSITIONS_EXPR)))
    return item_windows.groupBy(_ENTRY_KEYS).agg(
        F.max("per_word").alias("per_word"),
        size(positions).alias("coverable"),
        array_except(positions, shared).alias("own"),
    )


def _collect_distinct_elements(arrays: Column | str) -> Column:
    """Aggregate an array column into a single array of its distinct elements."""
    return array_distinct(flatten(collect_set(arrays)))


def _extract_windows(
    texts: DataFrame,
    canonicaliser: Canonicaliser,
    widths: Collection[int],
    predicate: Callable[[np.ndarray, int, Tokens], np.ndarray],
) -> DataFrame:
    """Return one row per window that satisfies ``predicate``, with its position and slot values."""

    def to_columns(windows: Windows, ids: np.ndarray) -> list[pa.Array]:
        tokens, is_template, width, starts, keys = windows
        rows = np.searchsorted(tokens.values.bounds, starts, "right") - 1
        scalar_cols = [
            keys.view(np.int64),
            ids[rows],
            starts - tokens.values.bounds[rows],
        ]
        scalar_cols += [
            tokens.values.sizes[rows],
            tokens.per_word()[rows],
            np.full(len(rows), width),
        ]
        scalar_cols += [np.full(len(rows), is_template)]
        slots = [
            tokens.slots(starts, width, kinds)
            for kinds in ([NUMBER, NAME, UNIT], [NAME])
        ]
        return [*map(pa.array, scalar_cols), *slots]

    def extract_batch(batch: pa.RecordBatch) -> list:
        window_groups = canonicaliser.windows(batch["text"], sorted(widths), predicate)
        parts = [
            to_columns(windows, batch["id"].to_numpy()) for windows in window_groups
        ]
        return [pa.concat_arrays(column) for column in zip(*parts)]

    return flat_map_texts(texts, extract_batch, _WINDOWS_SCHEMA)
