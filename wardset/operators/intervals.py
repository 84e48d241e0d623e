"""Aggregate the intervals that cover each point, without a range join.

The number line is recursively bisected into buckets, and each interval is assigned the level of the
first bisection that splits it. Its left segment then runs to the end of one bucket, and its right
segment starts at the beginning of the next. Within a bucket, a point is therefore covered by the
left segments that start at or before it and the right segments that end at or after it, which
reduces the problem to two running aggregates.

This is the centered interval tree of Edelsbrunner (1980), expressed as a group-by. Each interval
produces two rows and each point one row per level in use, regardless of overlap. No subtraction is
involved, so min and max are supported, and a very large value cannot cause precision loss in sums
that do not include it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_set,
    count,
    desc,
    expr,
    inline,
    struct,
    when,
)

from wardset.operators.joins import lookup_join
from wardset.sources.workspace import checkpoint_table

# Maps each column of ``value_aggregates`` to the function that merges its partial aggregates.
COMBINERS = {
    "events": F.sum,
    "filled": F.sum,
    "total": F.sum,
    "low": F.min,
    "high": F.max,
}

# Sort order for rows at the same position.
_STARTS, _POINT, _ENDS = range(3)


def value_aggregates() -> list[Column]:
    """Return aggregates for the row count and the non-null count, sum, min and max of ``value``."""
    aggregates = (
        count("*"),
        count("value"),
        F.sum("value"),
        F.min("value"),
        F.max("value"),
    )
    return [aggregate.alias(name) for aggregate, name in zip(aggregates, COMBINERS)]


def aggregate_covering_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``value_aggregates`` over the covering intervals of each distinct covered point.

    In addition to ``keys``, each point has an integer ``position``. Each interval has a ``value``
    and covers points with matching keys from ``first`` to ``last``, inclusive. Duplicate intervals
    are all counted. Intervals with ``last < first``, null keys or null bounds match nothing.
    """
    endpoints_sql = (
        f"(first AS position, {_STARTS} AS role), (last AS position, {_ENDS} AS role)"
    )
    level_sql = "length(bin(first ^ last)) - 1 AS level"
    segments = checkpoint_table(
        intervals.where("first <= last")
        .selectExpr(
            *keys,
            "value",
            "first < last AS is_cut",
            level_sql,
            f"inline(array({endpoints_sql}))",
        )
        .where(f"is_cut OR role = {_STARTS}")
        .groupBy(*keys, "level", "position", "role")
        .agg(*value_aggregates())
    )
    # The collected set is bounded: each key has at most 64 levels.
    levels = segments.groupBy(*keys).agg(collect_set("level").alias("levels"))
    query_points = lookup_join(
        points.select(*keys, "position").dropna(), levels, keys, "inner"
    )
    query_points = query_points.selectExpr(
        *keys, "position", "explode(levels) AS level", f"{_POINT} AS role"
    )
    combined = query_points.distinct().unionByName(segments, allowMissingColumns=True)

    bucket_window = Window.partitionBy(*keys, "level", "half")
    bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def running_aggregates(role: int, direction) -> Column:
        window = bucket_window.orderBy(direction("position"), direction("role"))
        masked = {name: when(col("role") == role, col(name)) for name in COMBINERS}
        return struct(
            *(merge(masked[n]).over(window).alias(n) for n, merge in COMBINERS.items())
        )

    return (
        combined.withColumn("half", expr("shiftright(bigint(position), level)"))
        .withColumn(
            "sides",
            array(running_aggregates(_STARTS, asc), running_aggregates(_ENDS, desc)),
        )
        .where(col("role") == _POINT)
        .select(*keys, "position", inline("sides"))
        .where("events IS NOT NULL")
        .groupBy(*keys, "position")
        .agg(*(merge(name).alias(name) for name, merge in COMBINERS.items()))
    )
