"""Deduplicate passages by finding runs of content-defined chunks with matching digests."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, count

from wardset.functions.columns import named
from wardset.llm.frames import (
    add_text_columns,
    flat_map_texts,
    unique_column_name,
    select_id_and_text,
    sanitise_text,
)
from wardset.llm.texts import Ragged, TextBlock, mix64
from wardset.operators.joins import lookup_join
from wardset.sources.workspace import checkpoint_table, scratch_tables

# Bit width of the gear hash, and therefore also the size of its rolling window in bytes.
_GEAR_BITS = 16


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    reach: int = 20,
    min_bytes: int = 100,
) -> DataFrame:
    """Remove duplicate passages from the text and add ``removed_spans`` and ``n_chunks`` columns.

    Texts are split into chunks of about ``2 * reach`` bytes. Boundaries depend only on local
    content, so a passage produces the same chunks at any offset. A chunk is a duplicate if its
    64-bit digest occurs earlier in the same text or in a document with a smaller integer id. Runs
    of duplicates are removed only if they span at least ``min_bytes``, which preserves common
    phrases. The first occurrence is kept intact, as is about one chunk at each end of later ones.
    Spans have a ``start`` and an exclusive ``end``, in code points of the original text.

    No rows are dropped. A null text stays null and has no chunks. Rows with the same id are not
    deduplicated against each other, and a row with a null id is only compared with itself.
    """
    if reach < 4:
        raise ValueError(
            "reach must be at least 4, the length of the longest character"
        )

    def extract_distinct_digests(batch: pa.RecordBatch) -> list:
        digests = content_defined_chunks(TextBlock(batch["text"]), reach)[0].distinct()[
            0
        ]
        return [digests.values.view(np.int64), batch["id"].to_numpy()[digests.rows]]

    texts = select_id_and_text(docs, id_col, text_col).where("id IS NOT NULL")
    with scratch_tables(docs.sparkSession) as save:
        chunks = save(
            flat_map_texts(texts, extract_distinct_digests, "digest long, id long")
        )
        owners = chunks.groupBy("digest").agg(
            F.min("id").alias("owner"), count("*").alias("n")
        )
        duplicates_by_doc = checkpoint_table(
            lookup_join(chunks, owners.where("n > 1").drop("n"), ["digest"], "inner")
            .where("id > owner")
            .groupBy("id")
            .agg(collect_set("digest").alias("digests"))
        )

    key_col = unique_column_name()
    digests_col = unique_column_name()
    deduped_col = unique_column_name()
    deduped_docs = add_text_columns(
        docs.join(
            duplicates_by_doc.toDF(key_col, digests_col),
            named(id_col) == col(key_col),
            "left",
        ),
        lambda texts, digests: _remove_repeated_spans(
            texts, Ragged.from_arrow(digests), reach, min_bytes
        ),
        f"{deduped_col} string, removed_spans array<struct<start: long, end: long>>, n_chunks long",
        sanitise_text(text_col),
        coalesce(digests_col, array()),
    )
    return deduped_docs.withColumn(
        text_col, coalesce(deduped_col, named(text_col))
    ).drop(key_col, digests_col, deduped_col)


def content_defined_chunks(
    block: TextBlock, reach: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return each text's chunk digests, and the chunks' start and end offsets in the block.

    A chunk ends at a byte whose gear hash is the local minimum within ``reach`` bytes on each side.
    Unlike a bitmask test, this keeps chunks close to their mean length independently of the
    previous boundary. Whitespace has priority, so words are only split if there is none nearby.
    Every tied minimum is a boundary, so a short repeating byte pattern yields identical chunks.
    """
    data = block.data
    text_starts = block.offsets[:-1]
    text_ends = block.offsets[1:] - 1
    is_mid_character = (np.roll(data, -1) & 0xC0) == 0x80
    penalty = (data > 0x20).astype(np.uint16) + is_mid_character
    ranks = penalty << (_GEAR_BITS - 2) | gear_hashes(data) >> 2
    centre_ranks = ranks[reach:-reach]
    is_cut = centre_ranks == _sliding_minimum(ranks, 2 * reach + 1)[: len(centre_ranks)]
    cuts = np.flatnonzero(is_cut) + reach + 1
    rows = np.searchsorted(text_starts, cuts, "right") - 1
    cuts = cuts[
        (cuts - text_starts[rows] >= reach + _GEAR_BITS)
        & (text_ends[rows] - cuts >= reach)
    ]
    starts = np.sort(np.concatenate([text_starts[text_starts < text_ends], cuts]))
    ends = np.sort(np.concatenate([cuts, text_ends[text_starts < text_ends]]))
    return block.hashes(starts, ends), starts, ends


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``h = 2 * h + gear[byte]`` at each byte by window doubling."""
    gear = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
    hashes, window = gear.take(data), 1
    while window < _GEAR_BITS:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each forward window of ``width`` values, truncated at the array end."""
    minima, window = values.copy(), 1
    while window < width:
        step = min(window, width - window)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        window += step
    return minima


def _remove_repeated_spans(
    texts: pa.Array, seen_digests: Ragged, reach: int, min_bytes: int
) -> list:
    """Return the deduplicated texts (null if unchanged), removed spans and chunk counts."""
    block = TextBlock(texts)
    digests, starts, ends = content_defined_chunks(block, reach)

    def salt_by_row(hashes: Ragged) -> np.ndarray:
        return hashes.values.view(np.uint64) + mix64(hashes.rows.astype(np.uint64))

    unique_keys, first_indices = np.unique(salt_by_row(digests), return_index=True)
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[first_indices] = np.isin(
        unique_keys, salt_by_row(seen_digests), assume_unique=True
    )
    starts = starts[is_duplicate]
    ends = ends[is_duplicate]
    starts, ends = np.setdiff1d(starts, ends, True), np.setdiff1d(ends, starts, True)
    runs = np.column_stack([starts, ends])[ends - starts >= min_bytes]

    deduped = [None] * len(texts)
    spans = [[] for _ in range(len(texts))]
    bounds = np.searchsorted(runs[:, 0], block.offsets)
    for row in np.flatnonzero(np.diff(bounds)):
        start, end = block.offsets[row], block.offsets[row + 1] - 1
        split_points = runs[bounds[row] : bounds[row + 1]].ravel() - start
        parts = [
            part.tobytes().decode()
            for part in np.split(block.data[start:end], split_points)
        ]
        positions = np.cumsum([len(part) for part in parts]).tolist()
        deduped[row], spans[row] = "".join(parts[::2]), list(
            zip(positions[::2], positions[1::2])
        )
    return [deduped, spans, digests.sizes]
