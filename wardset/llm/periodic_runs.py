"""Detect and collapse periodic runs, where a text repeats the same word sequence consecutively.

These runs come from broken templates and degenerate generator output. The work is partitioned by
period scale: each text is exploded into overlapping tiles for each octave of periods, tiles are
processed independently, and the resulting fragments are shuffled by text and period and merged into
complete runs. A huge repetitive text is therefore spread across many tasks, while texts without
runs are rarely shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardset.llm.frames import (
    add_text_columns,
    short_digest,
    flat_map_texts_chunked,
    unique_column_name,
    sanitise_text,
)
from wardset.llm.texts import Ragged, TextBlock, is_space
from wardset.llm.tiles import RunRule, generate_tiles, solve_tile
from wardset.operators.bloom import BloomFilter
from wardset.operators.joins import lookup_join
from wardset.sources.workspace import checkpoint_table

_RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"


def collapse_periodic_runs(
    docs: DataFrame, text_col: str = "text", rule: RunRule = RunRule()
) -> DataFrame:
    """Return ``docs`` with each text's ``runs`` and a ``collapsed_text`` with the repeats removed.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    span of ``length`` words from ``start`` whose smallest ``period`` satisfies ``rule``. Runs may
    overlap or nest, and are sorted by start, then period.

    The collapsed text omits every word after the first period of any run, along with its preceding
    whitespace. A null text is treated as empty and has no runs. Results depend only on the text, so
    ids may be null or duplicated, and duplicate texts are searched for runs only once.
    """
    digest_col = unique_column_name()
    keyed = docs.withColumn(digest_col, short_digest(sanitise_text(text_col)))
    texts = keyed.select(
        col(digest_col).alias("digest"), sanitise_text(text_col).alias("text")
    )
    merged_runs = _merge_fragments(
        _find_fragments(_build_tiles(texts, rule), rule), rule
    )
    sorted_runs = sort_array(collect_list(struct("start", "period", "length")))
    runs = transform(
        sorted_runs, lambda run: struct(run["start"], run["length"], run["period"])
    )
    runs_col = unique_column_name()
    runs_by_text = checkpoint_table(
        merged_runs.groupBy("digest")
        .agg(runs.cast(_RUNS_SCHEMA))
        .toDF(digest_col, runs_col)
    )

    candidates, unmatched = BloomFilter(runs_by_text, xxhash64(digest_col)).split(
        keyed, xxhash64(digest_col)
    )
    empty_runs = array().cast(_RUNS_SCHEMA)
    candidates = lookup_join(candidates, runs_by_text, [digest_col]).withColumn(
        "runs", coalesce(runs_col, empty_runs)
    )
    inputs = sanitise_text(text_col), col("runs")
    collapsed = add_text_columns(
        candidates.drop(runs_col), _collapse_runs, "collapsed_text string", *inputs
    )
    unchanged = unmatched.withColumns(
        {"runs": empty_runs, "collapsed_text": sanitise_text(text_col)}
    )
    return collapsed.union(unchanged).drop(digest_col)


def _build_tiles(texts: DataFrame, rule: RunRule) -> DataFrame:
    """Return one row per tile. The deduplication shuffle also spreads a text's tiles across tasks."""

    def generate_tile_rows(batch: pa.RecordBatch) -> Iterator[list]:
        for octave, row_indices, boundaries, words in generate_tiles(
            batch["text"], rule
        ):
            octaves = np.full(len(row_indices), octave)
            yield [
                batch["digest"].take(row_indices),
                octaves,
                boundaries,
                words.to_arrow(),
            ]

    schema = "digest binary, octave long, boundary long, words array<int>"
    tiles = flat_map_texts_chunked(texts, generate_tile_rows, schema)
    return tiles.dropDuplicates(["digest", "octave", "boundary"])


def _find_fragments(tiles: DataFrame, rule: RunRule) -> DataFrame:
    """Return one row per run fragment, with matched positions in the range ``[first, end)``."""

    def iter_fragments(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int]]:
        words = Ragged.from_arrow(batch["words"])
        tile_keys = zip(batch["octave"].to_pylist(), batch["boundary"].to_pylist())
        for row, ((octave, boundary), (start, end)) in enumerate(
            zip(tile_keys, pairwise(words.bounds))
        ):
            tile = words.values[start:end].tolist()
            for period, before, after in solve_tile(tile, octave, rule.stride(octave)):
                yield row, period, boundary - before, boundary + after

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, *fragment_cols = np.fromiter(
                iter_fragments(batch), (np.int64, 4)
            ).T.copy()
            columns = [batch["digest"].take(row_indices), *fragment_cols]
            yield pa.record_batch(columns, ["digest", "period", "first", "end"])

    return tiles.mapInArrow(
        process_batches, "digest binary, period long, first long, end long"
    )


def _merge_fragments(fragments: DataFrame, rule: RunRule) -> DataFrame:
    """Merge overlapping or adjacent fragments per text and period. A gap starts a new run."""
    window = Window.partitionBy("digest", "period").orderBy("first", "end")
    is_run_start = col("first") > lag("end", default=-1).over(window)
    start = F.max(when(col("opens_run"), col("first"))).over(window)
    return (
        fragments.withColumn("opens_run", is_run_start)
        .withColumn("start", start)
        .groupBy("digest", "period", "start")
        .agg(expr("max(end) + period - start AS length"))
        .where(f"length >= greatest({rule.min_words}, {rule.min_repeats} * period)")
    )


def _collapse_runs(texts: pa.Array, runs: pa.Array) -> list:
    block = TextBlock(texts)
    word_starts, word_ends = block.runs(~is_space(block.data))
    start, length, period = (field.to_numpy() for field in runs.flatten().flatten())
    first_word_idx = np.searchsorted(word_starts, block.offsets[:-1])
    prev_word_idx = (
        np.repeat(first_word_idx, pc.list_value_length(runs).to_numpy()) + start - 1
    )
    return [
        block.without(
            word_ends[prev_word_idx + period], word_ends[prev_word_idx + length]
        )
    ]
