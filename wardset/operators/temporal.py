"""Operators on an entity's events in the look-ahead window ``(t, t + horizon]``.

An *anchor* is a row whose timestamp ``t`` is the prediction time. Timestamps are bucketed by the
horizon length, so a window covers the rest of its anchor's bucket and the start of the next.
This turns each range join into an equi-join on entity and bucket, and reduces skew by spreading
an entity with a long history over many tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, expr, isnull, lit, when

from wardset.functions.times import time_bucket
from wardset.operators.joins import salted_join, lookup_join, union_all
from wardset.operators.ranking import running_totals
from wardset.sources.workspace import checkpoint_if_large


@dataclass(frozen=True)
class Timeline:
    """Names of the columns used to join anchors to events."""

    entity: str
    anchor_time: str
    event_time: str


def filter_valid_anchors(
    anchors: DataFrame, time_col: str, entity_col: str | None = None
) -> DataFrame:
    """Drop anchors with a null ``time_col`` or, if given, a null ``entity_col``."""
    timestamped = anchors.where(col(time_col).isNotNull())
    return timestamped.where(col(entity_col).isNotNull()) if entity_col else timestamped


def flag_future_event(
    anchors: DataFrame,
    events: DataFrame,
    timeline: Timeline,
    horizon: timedelta,
    flags: str | Mapping[str, Column],
    measure_first: bool = False,
) -> DataFrame:
    """Add a 0/1 flag to each anchor indicating whether its entity has an event in the window.

    ``flags`` is the output column name, or a mapping of column names to conditions on ``events``.
    Anchors are joined to an event summary rather than to individual events. With ``measure_first``,
    the summary's size is measured before the anchors are read, which avoids shuffling a large
    anchor table when the summary is small.
    """
    seconds = lit(horizon_seconds(horizon))
    return _add_future_event_flags(
        anchors, events, timeline, seconds, flags, measure_first=measure_first
    )


def flag_future_self(
    df: DataFrame,
    entity_col: str,
    time_col: str,
    horizon: timedelta,
    flags: Mapping[str, Column],
    measure_first: bool = False,
) -> DataFrame:
    """Flag rows whose entity has a strictly later row matching a condition within the horizon."""
    return flag_future_event(
        df, df, Timeline(entity_col, time_col, time_col), horizon, flags, measure_first
    )


def flag_by_horizon(
    anchors: DataFrame,
    events: DataFrame,
    timeline: Timeline,
    hours: Sequence[int],
    flags: str | Mapping[str, Column],
) -> DataFrame:
    """Compute ``flag_future_event`` in one pass, with a row per anchor and ``horizon_hours``."""
    if min(hours) < 1:
        raise ValueError(f"Horizons must be positive numbers of hours, not {hours}")
    horizons = explode(lit(sorted(set(hours))))
    anchors, events = (
        df.withColumn("horizon_hours", horizons) for df in (anchors, events)
    )
    seconds = col("horizon_hours").cast("long") * 3600
    return _add_future_event_flags(
        anchors, events, timeline, seconds, flags, by=["horizon_hours"]
    )


def join_future_events(
    anchors: DataFrame, events: DataFrame, timeline: Timeline, horizon: timedelta
) -> DataFrame:
    """Join each anchor to the events in its window. The inputs may share only the entity column."""
    seconds = lit(horizon_seconds(horizon))
    start = col(timeline.anchor_time)
    event_time = col(timeline.event_time)
    bucket = time_bucket(start, seconds)
    windows = anchors.withColumn("_end", start + lit(horizon))
    windows = windows.withColumn("_bucket", explode(array(bucket, bucket + 1)))
    events = events.withColumn("_bucket", time_bucket(event_time, seconds))
    joined = salted_join(windows, events, [timeline.entity, "_bucket"])
    return joined.where((event_time > start) & (event_time <= col("_end"))).drop(
        "_bucket", "_end"
    )


def count_future_events(
    anchors: DataFrame,
    events: DataFrame,
    timeline: Timeline,
    horizon: timedelta,
    count_col: str,
) -> DataFrame:
    """Add the event count for each anchor's window without joining to individual events."""
    event_time = col(timeline.event_time)
    intervals = {
        count_col: events.select(timeline.entity, event_time - lit(horizon), event_time)
    }
    return count_open_intervals(
        anchors, timeline.entity, timeline.anchor_time, intervals
    )


def count_open_intervals(
    anchors: DataFrame,
    entity_col: str,
    time_col: str,
    intervals: Mapping[str, DataFrame],
) -> DataFrame:
    """Add the number of intervals of each kind that are active at each anchor's timestamp.

    ``intervals`` maps output column names to DataFrames with three columns: entity, start and end.
    Each start contributes +1 and each end -1. An entity's deltas sum to zero, so one global running
    total gives every count, regardless of interval or history length. Intervals with a null bound
    are ignored, so fill those bounds first.
    """
    deltas = [
        anchors.select(
            entity_col, time_col, lit(None).alias("_kind"), lit(0).alias("_step")
        )
    ]
    for kind, table in intervals.items():
        valid = table.toDF(entity_col, "_start", "_end").where("_start < _end")
        endpoints = expr("stack(2, _start, 1, _end, -1)").alias(time_col, "_step")
        deltas.append(valid.select(entity_col, endpoints, lit(kind).alias("_kind")))
    grouped = filter_valid_anchors(union_all(deltas), time_col, entity_col).groupBy(
        entity_col, time_col
    )
    net_deltas = (
        F.sum(when(col("_kind") == kind, col("_step")).otherwise(0)).alias(kind)
        for kind in intervals
    )
    changes = grouped.agg(bool_or(isnull("_kind")).alias("_is_anchor"), *net_deltas)
    totals = running_totals(
        changes, [], [col(entity_col), col(time_col)], list(intervals)
    )
    counts = totals.where("_is_anchor").select(
        entity_col,
        time_col,
        *(col(f"running_{kind}").alias(kind) for kind in intervals),
    )
    return lookup_join(anchors, counts, [entity_col, time_col]).fillna(
        0, list(intervals)
    )


def future_event_kinds(
    anchors: DataFrame,
    events: DataFrame,
    timeline: Timeline,
    horizon: timedelta,
    kind: str,
) -> DataFrame:
    """Return one row per anchor and distinct event ``kind`` in its window."""
    seconds = lit(horizon_seconds(horizon))
    keys = [timeline.entity, kind]
    summary = _summarize_event_buckets(
        events, keys, timeline.event_time, seconds, {"event": lit(True)}
    )
    bucketed = anchors.withColumn(
        "_bucket", time_bucket(col(timeline.anchor_time), seconds)
    )
    joined = salted_join(bucketed, summary, [timeline.entity, "_bucket"], pin=True)
    return joined.where(_has_event("event", timeline.anchor_time)).select(
        *anchors.columns, kind
    )


def _add_future_event_flags(
    anchors: DataFrame,
    events: DataFrame,
    timeline: Timeline,
    seconds: Column,
    flags: str | Mapping[str, Column],
    by: Sequence[str] = (),
    measure_first: bool = False,
) -> DataFrame:
    conditions = {flags: lit(True)} if isinstance(flags, str) else flags
    keys = [timeline.entity, *by]
    summary = _summarize_event_buckets(
        events, keys, timeline.event_time, seconds, conditions
    )
    bucketed = anchors.withColumn(
        "_bucket", time_bucket(col(timeline.anchor_time), seconds)
    )
    summary = checkpoint_if_large(summary) if measure_first else summary
    return lookup_join(bucketed, summary, [*keys, "_bucket"]).select(
        *anchors.columns,
        *(
            when(_has_event(n, timeline.anchor_time), 1).otherwise(0).alias(n)
            for n in conditions
        ),
    )


def _summarize_event_buckets(
    events: DataFrame,
    keys: list[str],
    time_col: str,
    seconds: Column,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events to two boundary timestamps per key, bucket and condition.

    These are enough to evaluate every window: an anchor has a matching event if it precedes the
    last event in its own bucket, or is at most one horizon before the first event in the next.
    """
    event_time = col(time_col)
    is_next = col("_ahead") == 1
    matching = events.where(event_time.isNotNull() & reduce(or_, conditions.values()))
    bucketed = matching.withColumn("_own", time_bucket(event_time, seconds))
    exploded = bucketed.withColumn("_ahead", explode(lit([0, 1])))
    horizon = seconds * lit(timedelta(seconds=1))
    bounds = []
    for name, condition in conditions.items():
        bounds.append(
            F.max(when(condition & ~is_next, event_time)).alias(f"_{name}_until")
        )
        bounds.append(
            (F.min(when(condition & is_next, event_time)) - horizon).alias(
                f"_{name}_from"
            )
        )
    return exploded.groupBy(*keys, (col("_own") - col("_ahead")).alias("_bucket")).agg(
        *bounds
    )


def _has_event(name: str, time_col: str) -> Column:
    return (col(time_col) < col(f"_{name}_until")) | (
        col(time_col) >= col(f"_{name}_from")
    )


def horizon_seconds(horizon: timedelta) -> int:
    """Validate the horizon and return its length in seconds, which is also the bucket width."""
    if horizon <= timedelta(0) or horizon.microseconds:
        raise ValueError(
            f"A horizon must be a positive number of whole seconds, not {horizon}"
        )
    return horizon // timedelta(seconds=1)
