"""Collect the last N values preceding a row, in ordered groups of any size.

A window function would process each group in a single task. Instead, rows are shuffled once into
sorted range partitions of similar size, identified by the ``page`` column, and each partition is
scanned locally. Only the rows at the start of a partition are joined to the trailing values of
earlier partitions.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    flatten,
    least,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from wardset.operators.joins import lookup_join
from wardset.sources.workspace import SaveFn, checkpoint_table

# Row roles. A query row is either complete or waiting for values from earlier partitions.
# Head and tail mark the first and last row of a partition.
_DONE, _WAITING, _HEAD, _TAIL = range(4)

# Maximum number of values per output batch, unless a single row exceeds it.
_BATCH_VALUES = 1 << 20


def preceding_values(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    value: str,
    most: int,
    save: SaveFn = lambda df: df,
) -> DataFrame:
    """Return the query rows (those with a null ``value``), replacing ``value`` with ``picked``.

    ``picked`` holds, in order, the last ``most`` values preceding the row in its ``by`` group. Rows
    with no preceding values are dropped. Values must be integers and ``by`` must be non-null. If the
    result is read repeatedly, pass ``save`` to materialize the few rows that require a join.
    """
    partitioned = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    partitioned = partitioned.withColumns(
        {value: col(value).cast("long"), "page": spark_partition_id()}
    )
    new_fields = StructType.fromDDL("picked array<long>, role byte")
    schema = StructType([*partitioned.drop(value).schema, *new_fields])
    scan = partial(_scan_page, by=by, value=value, most=most)
    scanned = checkpoint_table(partitioned.mapInArrow(scan, schema))

    done, waiting = (scanned.where(col("role") == role) for role in (_DONE, _WAITING))
    joined = lookup_join(
        waiting, _compute_page_carryover(scanned, by, most), [*by, "page"], "inner"
    )
    joined = joined.withColumn("picked", _take_last(concat("carried", "picked"), most))
    resolved = save(joined.where("size(picked) > 0").drop("carried"))
    return done.unionByName(resolved).drop("page", "role")


def _compute_page_carryover(
    scanned: DataFrame, by: Sequence[str], most: int
) -> DataFrame:
    """For the first group of each partition, collect its last values from earlier partitions."""
    boundaries = scanned.where(col("role").isin(_HEAD, _TAIL))
    group_window = Window.partitionBy(*by)
    size = F.size("picked")
    with_offsets = boundaries.withColumn(
        "place", F.sum(size).over(group_window.orderBy("page", "role"))
    )
    lookback_window = group_window.orderBy("place").rangeBetween(1 - most, 0)
    values = flatten(collect_list(when(size > 0, col("picked"))).over(lookback_window))
    heads = with_offsets.withColumn("carried", _take_last(values, most)).where(
        col("role") == _HEAD
    )
    return heads.select(*by, "page", "carried")


def _take_last(values: Column, most: int) -> Column:
    count = least(F.size(values), lit(most)).cast("int")
    return F.slice(values, F.size(values) - count + 1, count)


def _scan_page(
    batches: Iterator[pa.RecordBatch], by: Sequence[str], value: str, most: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's head, query rows and tail, with partition-local preceding values."""
    last_row = None
    carryover = np.empty(0, np.int64)
    in_first_group = True
    batch_size = max(_BATCH_VALUES // most, 1)
    for batch in filter(len, batches):
        rows = batch.drop_columns(value)
        if last_row is None:
            last_row = rows[:1]
            yield _with_preceding_values(last_row, carryover, [0], [0], [_HEAD])
        lagged = pa.concat_batches([last_row, rows[:-1]])
        is_group_start = np.any(
            [np.asarray(pc.not_equal(rows[c], lagged[c])) for c in by], axis=0
        )
        has_value = np.asarray(batch[value].is_valid())
        values = np.concatenate([carryover, batch[value].drop_null().to_numpy()])
        end_offsets = len(carryover) + np.cumsum(has_value)
        group_offsets = np.maximum.accumulate(
            np.where(is_group_start, end_offsets - has_value, 0)
        )
        counts = np.minimum(end_offsets - group_offsets, most)
        is_waiting = in_first_group & (np.cumsum(is_group_start) == 0) & (counts < most)
        roles = np.where(is_waiting, _WAITING, _DONE)
        query_indices = np.flatnonzero(~has_value & (is_waiting | (counts > 0)))
        for start in range(0, len(query_indices), batch_size):
            idx = query_indices[start : start + batch_size]
            yield _with_preceding_values(
                rows.take(idx), values, end_offsets[idx], counts[idx], roles[idx]
            )
        last_row = rows[-1:]
        carryover = values[len(values) - counts[-1] :]
        in_first_group &= not is_group_start.any()
    if last_row is not None:
        yield _with_preceding_values(
            last_row, carryover, [len(carryover)], [len(carryover)], [_TAIL]
        )


def _with_preceding_values(
    rows: pa.RecordBatch,
    values: np.ndarray,
    end_offsets: Sequence,
    counts: Sequence,
    roles: Sequence,
) -> pa.RecordBatch:
    """Append the ``picked`` (``values[end - count:end]`` for each row) and ``role`` columns."""
    offsets = np.concatenate([[0], np.cumsum(counts)])
    indices = np.arange(offsets[-1]) + np.repeat(end_offsets - offsets[1:], counts)
    picked = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values[indices])
    return rows.append_column("picked", picked).append_column(
        "role", pa.array(roles, pa.int8())
    )
