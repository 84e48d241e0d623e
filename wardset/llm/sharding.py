"""Partition a corpus into size-bounded shards using extendible hashing.

A shard holds the documents whose hash starts with its bit prefix. Starting from a single bucket,
each oversized bucket is split on its next bit, leaving the others unchanged (Fagin et al.,
"Extendible Hashing", 1979). As the corpus grows, a shard is either kept or split, and documents
never move between two existing shards.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from wardset.functions.columns import named, select_columns
from wardset.llm.frames import broadcast_if_small, unique_column_name, sanitise_text
from wardset.operators.joins import union_all
from wardset.sources.workspace import checkpoint_table, scratch_tables

HASH_BITS = 60

# Each pass goes this many bits deeper than uniform buckets would need, usually avoiding another pass.
_EXTRA_BITS = 4

# Each shard gets its own task, except that shards smaller than this may share one.
_TASK_BYTES = 8 << 20


def build_shard_directory(
    docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Build the shard directory, with one row per shard.

    The columns are ``shard_id``, ``depth``, ``prefix``, ``n_docs``, ``n_bytes`` and ``oversized``.
    ``prefix`` is the first ``depth`` bits of the hash of id and text, and ``shard_id`` is the same
    bits with a leading 1. A document's size is the UTF-8 byte length of its text (0 if null), and
    null ids are hashed like any other value. Shards are never empty and do not exceed ``max_bytes``,
    with one exception: hashing cannot split a single document or rows with identical id and text.
    If these alone exceed the limit, they get their own shard, flagged ``oversized``.

    The texts are read once. Each pass then aggregates sizes for multiple tree levels at a time.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    text_bytes = octet_length(sanitise_text(text_col)).cast("long")
    with scratch_tables(docs.sparkSession) as save:
        doc_sizes = save(
            docs.select(
                _document_hash(id_col, text_col).alias("hash"),
                text_bytes.alias("n_bytes"),
            )
        )
        pending, depth, largest_bytes = (
            doc_sizes,
            0,
            doc_sizes.agg(F.sum("n_bytes")).first()[0] or 0,
        )
        shards = []
        while largest_bytes is not None:
            required_bits = math.ceil(math.log2(max(largest_bytes / max_bytes, 1)))
            min_depth, depth = depth, min(
                depth + required_bits + _EXTRA_BITS, HASH_BITS
            )
            buckets = save(_split_buckets(pending, min_depth, depth, max_bytes))
            shards.append(buckets.where("NOT splits"))
            largest_bytes = buckets.where("splits").agg(F.max("n_bytes")).first()[0]
            if largest_bytes is not None:
                prefixes_to_split = broadcast_if_small(
                    buckets.where("splits").select("prefix")
                )
                in_bucket = shiftright("hash", HASH_BITS - depth) == col("prefix")
                pending = doc_sizes.join(prefixes_to_split, in_bucket, "left_semi")
        directory = union_all(shards).selectExpr(
            "shiftleft(1L, depth) + prefix AS shard_id",
            *("depth", "prefix", "n_docs", "n_bytes"),
            f"n_bytes > {max_bytes} AS oversized",
        )
        return checkpoint_table(directory)


def assign_shards(
    docs: DataFrame,
    directory: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``shard_id`` to ``docs``, placing each shard in a single partition, sorted by hash.

    The join key (slot) is a hash prefix with enough bits to number the shards. A shallower shard
    spans several slots and deeper shards share one, so a single deep shard does not double the
    lookup table. Rows added after the directory was built get null if they match no shard.
    """
    num_shards, total_bytes = directory.agg(
        count("*"), zeroifnull(F.sum("n_bytes"))
    ).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(math.ceil(total_bytes / _TASK_BYTES), parallelism), max(num_shards, 1)
    )
    shift = HASH_BITS - num_shards.bit_length()
    entries = directory.selectExpr(
        "shard_id",
        f"shiftleft(prefix, {HASH_BITS} - depth) AS first",
        f"shiftleft(prefix + 1, {HASH_BITS} - depth) - 1 AS last",
    )
    slots = explode(sequence(shiftright("first", shift), shiftright("last", shift)))
    slot_col = unique_column_name()
    entry_col = unique_column_name()
    hash_col = unique_column_name()
    entries = entries.select(slots.alias(slot_col), struct("*").alias(entry_col))
    in_slot = shiftright(hash_col, shift) == col(slot_col)
    in_shard = col(hash_col).between(col(entry_col)["first"], col(entry_col)["last"])
    # Equal hash ranges hold roughly equal bytes, whereas hash-partitioning on shard id would skew.
    partition_id = col(entry_col)["first"] / (1 << HASH_BITS) * num_partitions
    return (
        docs.withColumn(hash_col, _document_hash(id_col, text_col))
        .join(broadcast_if_small(entries), in_slot & in_shard, "left")
        .withColumn("shard_id", col(entry_col)["shard_id"])
        .repartitionById(
            num_partitions,
            pmod(zeroifnull(partition_id).cast("int"), lit(num_partitions)),
        )
        .drop(slot_col, entry_col)
        .sortWithinPartitions("shard_id", hash_col)
        .drop(hash_col)
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    max_bytes: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Write one Parquet file per shard and return the saved documents and shard directory.

    Shards are written to ``folder/shards/shard_id=N``. The directory is written last, to
    ``folder/directory``, so it marks a completed run. Neither path may already exist.
    """
    directory = build_shard_directory(docs, max_bytes, id_col, text_col)
    sharded = assign_shards(docs, directory, id_col, text_col)
    sharded.write.partitionBy("shard_id").parquet(f"{folder}/shards")
    directory.write.parquet(f"{folder}/directory")

    def read_back(df: DataFrame, name: str) -> DataFrame:
        loaded = docs.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
        return select_columns(loaded, df.columns)

    return read_back(sharded, "shards"), read_back(directory, "directory")


def _document_hash(id_col: str, text_col: str) -> Column:
    return shiftrightunsigned(
        xxhash64(named(id_col), sanitise_text(text_col)), 64 - HASH_BITS
    )


def _split_buckets(
    doc_sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Split buckets from ``min_depth`` to ``max_depth``; ``splits`` flags those to split further."""

    def aggregate_by_prefix(buckets: DataFrame) -> DataFrame:
        prefix = expr(f"shiftright(low, {HASH_BITS} - depth) AS prefix")
        sums = (F.sum(name).alias(name) for name in ("n_docs", "n_bytes"))
        hash_bounds = F.min("low").alias("low"), F.max("high").alias("high")
        return buckets.groupBy("depth", prefix).agg(*sums, *hash_bounds)

    per_doc_exprs = [
        "hash AS low",
        "hash AS high",
        "1 AS n_docs",
        "n_bytes",
        f"{max_depth} AS depth",
    ]
    leaves = aggregate_by_prefix(doc_sizes.selectExpr(*per_doc_exprs))
    tree = aggregate_by_prefix(
        leaves.withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
    )
    # Bucket size never grows with depth, so if a bucket's parent splits, all its ancestors do.
    siblings = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_splits = F.sum("n_bytes").over(siblings) > max_bytes
    parent_splits &= F.min("low").over(siblings) < F.max("high").over(siblings)
    return (
        tree.withColumn("reached", parent_splits | (col("depth") == min_depth))
        .withColumn("splits", expr(f"n_bytes > {max_bytes} AND low < high"))
        .where(f"reached AND (NOT splits OR depth = {max_depth})")
    )
