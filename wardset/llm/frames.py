"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    row_number,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardset.functions.columns import named
from wardset.llm.texts import iter_batch_slices
from wardset.operators.bloom import BloomFilter
from wardset.sources.workspace import checkpoint_table

# Narrow tables with up to this many rows are broadcast to avoid shuffling the texts.
MAX_BROADCAST_ROWS = 1_000_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def sanitise_text(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with the empty string."""
    return make_valid_utf8(coalesce(named(column).cast("string"), lit("")))


def short_digest(text: Column) -> Column:
    """Return the first half of a text's SHA-256 as a compact deduplication key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``id`` and ``text``, so input columns cannot collide with internal ones."""
    return docs.select(
        named(id_col).cast("long").alias("id"), sanitise_text(text_col).alias("text")
    )


def unit_hash(*values: Column) -> Column:
    """Hash the values to a pseudo-random number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def add_text_columns(
    docs: DataFrame,
    compute: Callable[..., list],
    schema: str,
    text: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema`` to ``docs`` by applying ``compute`` to batches of texts.

    ``compute`` takes an Arrow array for ``text`` and for each of ``extra_cols``, and returns one
    array per output column. Other columns stay in the JVM.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        outputs = (
            compute(*(array[row_slice] for array in arrays))
            for row_slice in iter_batch_slices(arrays[0])
        )
        batches = [pa.record_batch(columns, schema=arrow_schema) for columns in outputs]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    _set_default_batch_size(docs.sparkSession)
    result = arrow_udf(compute_batch, spark_schema)(text, *extra_cols)
    return docs.withColumns({name: result[name] for name in spark_schema.names})


def flat_map_texts(
    rows: DataFrame, map_fn: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Flat-map batches of rows with a ``text`` column; ``map_fn`` returns one array per column."""
    return flat_map_texts_chunked(rows, lambda batch: [map_fn(batch)], schema)


def flat_map_texts_chunked(
    rows: DataFrame, map_fn: Callable[[pa.RecordBatch], Iterable[list]], schema: str
) -> DataFrame:
    """Like ``flat_map_texts``, for a function that yields a large output in chunks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                for columns in map_fn(batch[row_slice]):
                    yield pa.record_batch(columns, schema=arrow_schema)

    _set_default_batch_size(rows.sparkSession)
    return rows.mapInArrow(map_partition, schema)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table has few rows. It should be narrow and cheap to count."""
    return broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def join_by_id(docs: DataFrame, id_col: str, lookup: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to a narrow, materialised lookup table on its first column, which is dropped.

    For inner and semi joins where the lookup table is too large to broadcast, a Bloom filter of
    bounded size drops most unmatched documents before the shuffle.
    """
    join_key = unique_column_name()
    lookup = lookup.toDF(join_key, *lookup.columns[1:])
    if lookup.count() <= MAX_BROADCAST_ROWS:
        lookup = broadcast(lookup)
    elif how in ("inner", "left_semi"):
        bloom_filter = BloomFilter(lookup, xxhash64(col(join_key).cast("string")))
        docs = bloom_filter.thin(docs, xxhash64(named(id_col).cast("string")))
    return docs.join(lookup, named(id_col) == col(join_key), how).drop(join_key)


def keep_representatives(
    docs: DataFrame, id_col: str, assignments: DataFrame
) -> DataFrame:
    """Keep one row of ``docs`` per group representative, plus all rows with a null id.

    ``assignments`` has one row per row of ``docs`` and two columns: the id and its representative.
    """
    id_stats = assignments.toDF("id", "winner").groupBy("id")
    id_stats = id_stats.agg(
        expr("bool_or(id = winner) AS wins"), count("*").alias("rows")
    )
    affected = checkpoint_table(id_stats.where("NOT wins OR rows > 1"))
    unaffected_docs = join_by_id(docs, id_col, affected.select("id"), "left_anti")
    duplicate_ids = affected.where("wins").select("id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    rank_col = unique_column_name()
    id_window = Window.partitionBy(named(id_col)).orderBy(to_json(struct("*")))
    duplicates = join_by_id(docs, id_col, duplicate_ids, "left_semi")
    deduplicated = duplicates.withColumn(rank_col, row_number().over(id_window)).where(
        col(rank_col) == 1
    )
    return unaffected_docs.union(deduplicated.drop(rank_col))


def count_by_class(labelled: DataFrame) -> dict[str, int]:
    """Return the row count per ``label``, sorted by label."""
    return dict(sorted(labelled.groupBy("label").count().collect()))


def sample_per_class(labelled: DataFrame, most: int) -> DataFrame:
    """Sample up to ``most`` distinct texts per ``label`` by smallest hash, ranked in ``place``.

    Duplicate texts do not affect the sample. A first pass over only the hashes finds each label's
    threshold, so only texts at or below it are shuffled.
    """
    hashed = labelled.select("label", "text", xxhash64("text").alias("hash"))
    rank = row_number().over(Window.partitionBy("label").orderBy("hash"))

    def take_bottom_k(rows: DataFrame) -> DataFrame:
        return rows.distinct().withColumn("place", rank).where(col("place") <= most)

    thresholds = (
        take_bottom_k(hashed.drop("text"))
        .groupBy("label")
        .agg(F.max("hash").alias("limit"))
    )
    candidates = hashed.join(
        broadcast_if_small(checkpoint_table(thresholds)), "label"
    ).where("hash <= limit")
    return take_bottom_k(candidates).drop("hash", "limit")


def _set_default_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless the user set it; each batch has several off-heap copies."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
