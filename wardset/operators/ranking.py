"""Exact ranks and running totals over groups of any size.

A window function would process each group in a single task. Instead, rows are split into sorted
range partitions of similar size, and each is processed independently and then offset by the totals
of earlier partitions. Range boundaries come from random sampling, so the partitions are
checkpointed before being read twice.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from wardset.functions.columns import named
from wardset.operators.joins import lookup_join
from wardset.sources.sizes import will_broadcast
from wardset.sources.workspace import checkpoint_if_large, checkpoint_table

_GROUP_RANGE_KEYS = ["_group", "_range"]


def dense_index(
    df: DataFrame, key: str, by: Sequence[str] = (), index: str = "node_index"
) -> DataFrame:
    """Assign a zero-based, ascending index to the distinct non-null keys of each ``by`` group."""
    order_by = [*by, key]
    keys = df.select(*order_by).where(col(key).isNotNull()).distinct()
    if will_broadcast(keys):
        # A table small enough to broadcast can be sorted in a single task.
        row_number = F.row_number().over(
            Window.partitionBy(isnull(key), *by).orderBy(key)
        )
        return keys.withColumn(index, row_number.cast("long") - 1)
    return _assign_row_numbers(
        keys.repartitionByRange(*order_by).sortWithinPartitions(*order_by), by, index
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column], index: str = "node_index"
) -> DataFrame:
    """Assign zero-based row numbers in ``order_by`` order. Ties always get distinct numbers."""
    return _assign_row_numbers(sort_table(df, order_by), [], index)


def sort_table(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sort ``df`` by ``keys`` for writing.

    Salting spreads a hot key across partitions. The salt is assigned in sorted order, so that a
    retried task sends each row to the same partition as before.
    """
    sorted_df = df.sortWithinPartitions(*map(named, df.columns))
    salted = sorted_df.withColumn("_salt", monotonically_increasing_id())
    return salted.orderBy(*keys, "_salt").drop("_salt")


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_X`` and group ``total_X`` per value column X.

    Values must be integers, and ``order_by`` must be unique within a ``by`` group. Rows are shuffled
    once: prefix sums are computed locally in each sorted partition, ignoring group boundaries, and
    then corrected with one offset per partition and group.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    local_sums = {f"running_{name}": _prefix_sums(col(name)) for name in value_cols}
    ranges = _save_ranges(sorted_df.withColumns(local_sums), by)
    subtotals = ranges.groupBy(*_GROUP_RANGE_KEYS).agg(
        *(F.sum(name).alias(name) for name in value_cols),
        *(
            expr(f"min_by(running_{name} - {name}, _row) AS _start_{name}")
            for name in value_cols
        ),
    )
    offsets = subtotals.select(
        *_GROUP_RANGE_KEYS,
        *(
            (_preceding_partitions_total(n) - col(f"_start_{n}")).alias(f"_shift_{n}")
            for n in value_cols
        ),
        *(
            F.sum(n).over(Window.partitionBy("_group")).alias(f"total_{n}")
            for n in value_cols
        ),
    )
    running_sums = {
        f"running_{name}": expr(f"running_{name} + _shift_{name}")
        for name in value_cols
    }
    adjusted = ranges.join(checkpoint_if_large(offsets), _GROUP_RANGE_KEYS).withColumns(
        running_sums
    )
    return adjusted.drop(
        *_GROUP_RANGE_KEYS, "_row", *(f"_shift_{name}" for name in value_cols)
    )


def remap_keys(
    df: DataFrame, index: DataFrame, key: str, output_col: str | None = None
) -> DataFrame:
    """Replace ``key`` with its ``node_index`` from ``index``, dropping unmatched rows."""
    columns = [
        col("node_index").alias(output_col or key) if c == key else c
        for c in df.columns
    ]
    return lookup_join(df, index.select(key, "node_index"), [key], "inner").select(
        *columns
    )


def _assign_row_numbers(
    sorted_df: DataFrame, by: Sequence[str], index: str
) -> DataFrame:
    ranges = _save_ranges(sorted_df, by)
    subtotals = ranges.groupBy(*_GROUP_RANGE_KEYS).agg(
        count("*").alias("_keys"), F.min("_row").alias("_first")
    )
    offsets = subtotals.select(
        *_GROUP_RANGE_KEYS,
        (_preceding_partitions_total("_keys") - col("_first")).alias("_shift"),
    )
    joined = ranges.join(checkpoint_if_large(offsets), _GROUP_RANGE_KEYS)
    return joined.select(
        *map(named, sorted_df.columns), expr("_row + _shift").alias(index)
    )


def _prefix_sums(value: Column) -> Column:
    """Compute the per-partition cumulative sum of ``value``, avoiding a window's extra shuffle."""

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_total = 0
        for batch in batches:
            yield pc.cumulative_sum_checked(batch, start=running_total)
            running_total += pc.sum(batch, min_count=0).as_py()

    return arrow_udf(scan, "long").asNondeterministic()(value.cast("long"))


def _save_ranges(ranges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Checkpoint sorted partitions with a group key, partition ID and locally consecutive ``_row``."""
    # Wrapping the group columns in a struct makes joins on them null-safe.
    key_columns = {
        "_group": struct(*by) if by else lit(0),
        "_range": spark_partition_id(),
    }
    return checkpoint_table(
        ranges.withColumns({**key_columns, "_row": monotonically_increasing_id()})
    )


def _preceding_partitions_total(value_col: str) -> Column:
    """Sum a group's subtotals from earlier partitions. Each has at most one row per group."""
    window = Window.partitionBy("_group").orderBy("_range")
    return F.sum(value_col).over(window) - col(value_col)
