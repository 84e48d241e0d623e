"""Join helpers that handle skewed keys.

None of these helpers forces a broadcast. Spark broadcasts a side whose size is within the session's
threshold; the helpers check the same size estimate and choose a join strategy to match.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, expr, lit, pmod

from wardset.functions.columns import select_columns
from wardset.sources.sizes import estimated_bytes, will_broadcast
from wardset.sources.workspace import checkpoint_if_large

_JOIN_COUNTER = count()

# Deduplicating key combinations pays off once a table is this many times larger than its key sets.
_PREAGGREGATION_THRESHOLD = 16

MAX_INLINE_KEYS = 500


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``. The columns of ``df`` come first.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if the join does not
    share its partitioning with an upstream or downstream aggregate or join. Unless ``lookup_df`` is
    broadcast, a constant unique to this join is therefore added as an extra join key. This does not
    affect which rows match.
    """
    if will_broadcast(lookup_df):
        joined = df.join(lookup_df, list(on), how)
    else:
        if how != "inner" and not df.isStreaming and will_broadcast(df.select(*on)):
            # The preserved side cannot be broadcast, but its keys can pre-filter the other side.
            lookup_df = lookup_df.join(df.select(*on), list(on), "left_semi")
        # The first term is always 0; it prevents the optimizer from constant-folding the marker.
        marker_col = f"_marker_{uuid4().hex}"
        marker = F.hash(on[0]) % 1 + next(_JOIN_COUNTER)
        left, right = (side.withColumn(marker_col, marker) for side in (df, lookup_df))
        joined = left.join(right, [*on, marker_col], how).drop(marker_col)
    return select_columns(joined, dict.fromkeys(df.columns + joined.columns))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    slice_rows: int = 64,
    pin: bool = False,
) -> DataFrame:
    """Inner join two tables, salting keys that may be skewed on both sides.

    Such a key produces far more rows than its input size suggests, so Spark would process it in one
    task. Its rows in ``left`` are salted into buckets of about ``slice_rows``, and its rows in
    ``right`` are replicated to each bucket. This limits the fan-out, so evenly sized shuffle
    partitions take similar amounts of work.

    ``pin`` fixes the partition count so that AQE does not coalesce tasks with small input but large
    output. It also disables skew splitting, so use it when ``right`` has bounded rows per key.
    """
    num_buckets = ceil(F.count("*") / slice_rows).cast("int").alias("_slices")
    hot_keys = left.groupBy(*on).agg(num_buckets).where("_slices > 1")
    if hot_keys.isEmpty():
        return left.join(right, list(on))
    hot_keys = checkpoint_if_large(hot_keys)
    left, right = (
        lookup_join(side, hot_keys, on).fillna({"_slices": 1}) for side in (left, right)
    )
    salted = left.withColumn("_slice", pmod(F.hash("*"), "_slices"))
    replicated = right.withColumn("_slice", explode(expr("sequence(0, _slices - 1)")))
    if pin:
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted = salted.repartition(num_partitions, *on, "_slice")
    return (
        salted.hint("merge").join(replicated, [*on, "_slice"]).drop("_slice", "_slices")
    )


def semi_join(df: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Return the rows of ``df`` whose key occurs at least once in ``other``. Nulls never match."""
    return filter_by_known_keys(df, {on: other.select(on)})


def filter_by_batch_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Like ``semi_join``, but for a large stored table and a batch that usually has few keys.

    Up to ``MAX_INLINE_KEYS`` keys are inlined as an IN filter. Unlike a join, the filter is pushed
    down to the scan, which skips non-matching row groups and pages if files are sorted by ``key``.
    """
    keys = batch.select(key).dropna().distinct()
    values = [row[key] for row in keys.take(MAX_INLINE_KEYS + 1)]
    if len(values) > MAX_INLINE_KEYS:
        return semi_join(df, keys, key)
    return df.where(col(key).isin(values))


def filter_by_known_keys(
    df: DataFrame,
    known: Mapping[str, DataFrame],
    shrink: Callable[[DataFrame], DataFrame] | None = None,
    shuffle_once: bool = False,
) -> DataFrame:
    """Semi-join ``df`` to ``known``, which maps column names to single-column tables of valid keys.

    Broadcastable key sets are applied first, without a shuffle. ``shrink`` may then drop rows and
    non-key columns before any shuffle. If ``df`` is much larger than the remaining key sets, or
    ``shuffle_once`` is set, they are checked against its distinct key combinations, so that its
    rows are shuffled only once for all keys.
    """
    filtered, large_key_sets = df, {}
    for key, valid_keys in known.items():
        if will_broadcast(valid_keys):
            filtered = filtered.join(valid_keys.toDF(key), key, "left_semi")
        else:
            large_key_sets[key] = valid_keys.toDF(key).distinct()
    filtered = shrink(filtered) if shrink else filtered

    def apply_semi_joins(input_df: DataFrame) -> DataFrame:
        return reduce(
            lambda acc, key: lookup_join(acc, large_key_sets[key], [key], "left_semi"),
            large_key_sets,
            input_df,
        )

    def should_preaggregate() -> bool:
        return estimated_bytes(df) > _PREAGGREGATION_THRESHOLD * sum(
            map(estimated_bytes, large_key_sets.values())
        )

    if (
        len(large_key_sets) > 1
        and not df.isStreaming
        and (shuffle_once or should_preaggregate())
    ):
        filtered = lookup_join(
            filtered,
            apply_semi_joins(df.select(*large_key_sets).distinct()),
            list(large_key_sets),
            "left_semi",
        )
    else:
        filtered = apply_semi_joins(filtered)
    return select_columns(
        filtered, [name for name in df.columns if name in filtered.columns]
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name. All tables must have the same columns."""
    return reduce(DataFrame.unionByName, tables)


def stack_tables(tables: Mapping[object, DataFrame], source_col: str) -> DataFrame:
    """Union the tables, prepending a ``source_col`` column with each table's key in ``tables``."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    )
