"""Exact deduplication that handles the most frequent texts without shuffling their rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lower,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)

from wardset.functions.columns import named
from wardset.llm.frames import unique_column_name, keep_representatives, sanitise_text
from wardset.sources.workspace import checkpoint_table

# Maximum sketch size supported by Spark's freqItems.
MAX_COUNTERS = 10_000


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = 10_000,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared after collapsing runs of ASCII whitespace. The smallest id in each group is
    kept, with nulls ordered last. Duplicate rows each count towards the group size and get the
    same result.

    Texts are read once and only digests are shuffled. A Misra-Gries sketch finds the digests that
    may account for over ``1 / (counters + 1)`` of the rows, and an exact count verifies them. These
    hot keys, at most ``counters``, are broadcast with their ``keep_id``, so their rows need no
    shuffle. The remaining rows are shuffled by digest, and none of their groups exceeds that share.
    """
    digests = checkpoint_table(
        docs.select(named(id_col).alias("id"), text_digest(text_col).alias("digest"))
    )
    aggregates = {"keep_id": F.min("id"), "group_size": count("*")}
    hot_keys = checkpoint_table(
        find_heavy_hitters(
            digests, "digest", counters, aggregates["keep_id"].alias("keep_id")
        )
        .withColumnRenamed("counter", "group_size")
        .where(col("group_size") > max(1, digests.count() // (counters + 1)))
    )
    hot_rows = digests.join(broadcast(hot_keys), "digest")
    remaining_rows = digests.join(
        broadcast(hot_keys), "digest", "left_anti"
    ).withColumns(
        {
            name: agg.over(Window.partitionBy("digest"))
            for name, agg in aggregates.items()
        }
    )
    return hot_rows.unionByName(remaining_rows).select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = 10_000,
) -> DataFrame:
    """Keep one row of ``docs`` per distinct text, plus all rows with a null id."""
    groups = find_exact_duplicates(docs, id_col, text_col, counters)
    return keep_representatives(docs, id_col, groups.select(named(id_col), "keep_id"))


def text_digest(column: str) -> Column:
    """Return the binary SHA-256 of a text with each ASCII whitespace run collapsed to one space."""
    return unhex(
        sha2(regexp_replace(sanitise_text(column), r"[\x20\x09-\x0D]+", " "), 256)
    )


def find_heavy_hitters(
    df: DataFrame, column: str, counters: int, *aggregates: Column
) -> DataFrame:
    """Return up to ``counters`` values, including all in over ``1 / (counters + 1)`` of the rows.

    Each value comes with its exact count, as ``counter``, and ``aggregates`` over its rows.

    Spark's ``freqItems`` is a Misra-Gries sketch: each task holds ``counters`` counters and
    decrements them all when none is free for a new value. One sketch per core is shuffled and
    merged, regardless of table size. A second pass counts only the remaining candidates.
    """
    if not 1 <= counters <= MAX_COUNTERS:
        raise ValueError(f"counters must be from 1 to {MAX_COUNTERS}")
    # The sketch cannot compare binary values, and a hash is also smaller.
    hashed = xxhash64(named(column))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    support = 1 / min(counters + 0.5, MAX_COUNTERS)
    sketch = (
        df.select(hashed.alias("hash"))
        .coalesce(parallelism)
        .freqItems(["hash"], support)
    )
    candidate_col = unique_column_name()
    candidates = sketch.select(explode(sketch.columns[0]).alias(candidate_col))
    candidate_rows = df.join(
        broadcast(candidates), hashed == col(candidate_col), "left_semi"
    )
    return candidate_rows.groupBy(named(column)).agg(
        count("*").alias("counter"), *aggregates
    )
