"""Point-in-time aggregates of an entity's event history, per anchor and event kind.

Anchors are never joined to individual events. Time is split into buckets the size of the lookback
window, so an anchor's window spans the end of the previous bucket and the start of its own. Running
aggregates within a bucket cover both parts, and a running total over whole buckets covers older
events. This spreads an entity with a long history over many tasks, partitioned by kind and bucket.

A late-arriving event, recorded in the bucket after the one it occurred in, both enters and leaves
the window in that bucket, so neither part covers it. Such events are aggregated as intervals.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardset.functions.times import time_bucket, to_micros
from wardset.operators.intervals import aggregate_covering_intervals, value_aggregates
from wardset.operators.joins import salted_join, lookup_join
from wardset.operators.temporal import Timeline, filter_valid_anchors, horizon_seconds
from wardset.sources.workspace import checkpoint_if_large, checkpoint_table

_SERIES_KEYS = ["entity", "kind"]
_BUCKET_KEYS = [*_SERIES_KEYS, "bucket"]

# Sort order for rows with the same timestamp in a series bucket. The summary row for prior buckets
# comes first; late events that occurred in those buckets but were recorded here share its role.
_EARLIER, _ENTERS, _EXPIRES, _ANCHOR = range(4)


def summarize_history(
    anchors: DataFrame,
    events: DataFrame,
    timeline: Timeline,
    kinds: Sequence[str],
    value: str,
    window: timedelta,
    recorded: str | None = None,
) -> DataFrame:
    """Return one row per anchor and ``kinds`` combination seen for its entity as of the anchor time.

    The output has the anchor columns and ``kinds``, followed by:

    - ``event_count``, ``last_time`` and ``last_value`` (the maximum ``value`` at that time) over
      all events at or before the anchor
    - ``recent_count``, ``recent_min``, ``recent_max`` and ``recent_mean`` over those less than
      ``window`` before the anchor

    Events with null values are counted but excluded from value statistics. Rows with a null entity
    or time are ignored, and events after an anchor never affect its results.

    If ``recorded`` names a timestamp column of ``events``, events recorded after an anchor are also
    excluded from its results. A null recorded time falls back to the event time. The last and
    recent events are still determined by event time.
    """
    bucket = time_bucket(col("time"), lit(horizon_seconds(window)))
    valid_anchors = filter_valid_anchors(anchors, timeline.anchor_time, timeline.entity)
    valid_anchors = valid_anchors.select(
        timeline.entity, timeline.anchor_time, struct("*")
    )
    valid_anchors = valid_anchors.toDF("entity", "time", "anchor").withColumn(
        "bucket", bucket
    )
    events = filter_valid_anchors(events, timeline.event_time, timeline.entity)
    available_time = (
        greatest(timeline.event_time, recorded) if recorded else timeline.event_time
    )
    events = events.select(
        timeline.entity, struct(*kinds), available_time, timeline.event_time, value
    )
    events = events.toDF(*_SERIES_KEYS, "time", "happened", "value").withColumn(
        "bucket", bucket
    )

    bucket_aggs = expr("count(*) AS events"), expr("max((happened, value)) AS last")
    bucket_totals = checkpoint_table(
        events.groupBy(_BUCKET_KEYS).agg(*bucket_aggs, F.min("time").alias("first"))
    )
    series_starts = bucket_totals.groupBy(_SERIES_KEYS).agg(
        F.min("first").alias("first")
    )
    series_anchors = salted_join(
        valid_anchors, series_starts, ["entity"], pin=True
    ).where("first <= time")
    series_anchors = checkpoint_table(
        series_anchors.drop("first").withColumn("role", lit(_ANCHOR))
    )
    combined = (
        _with_late_event_stats(series_anchors, events, window)
        if recorded
        else series_anchors
    )
    combined = combined.unionByName(
        _summarize_prior_buckets(bucket_totals, series_anchors),
        allowMissingColumns=True,
    )
    combined = combined.unionByName(
        _window_boundary_events(events, valid_anchors, window), allowMissingColumns=True
    )
    summaries = combined.select("role", "anchor.*", "kind.*", *_window_aggregates())
    return summaries.where(col("role") == _ANCHOR).drop("role")


def _summarize_prior_buckets(
    bucket_totals: DataFrame, series_anchors: DataFrame
) -> DataFrame:
    """Return the event count and last event before each series bucket that has an anchor."""
    anchor_buckets = (
        series_anchors.select(_BUCKET_KEYS).distinct().withColumn("role", lit(_EARLIER))
    )
    prior_totals = bucket_totals.drop("first").withColumn("bucket", col("bucket") + 1)
    series_window = Window.partitionBy(_SERIES_KEYS).orderBy("bucket")
    running_aggs = {
        "events": F.sum("events").over(series_window),
        "last": F.max("last").over(series_window),
    }
    combined = anchor_buckets.unionByName(prior_totals, allowMissingColumns=True)
    return combined.withColumns(running_aggs).where(col("role") == _EARLIER)


def _is_late(window: timedelta) -> Column:
    """Check whether an event was recorded in a later bucket than the one it occurred in."""
    return time_bucket(col("happened"), lit(horizon_seconds(window))) < col("bucket")


def _with_late_event_stats(
    series_anchors: DataFrame, events: DataFrame, window: timedelta
) -> DataFrame:
    """Add statistics for late events recorded by each anchor's time and still within its window."""
    position = to_micros(col("time"))
    expiry = to_micros(col("happened") + lit(window))
    intervals = events.where(_is_late(window)).withColumns(
        {"first": position, "last": expiry - 1}
    )
    points = series_anchors.withColumn("position", position)
    late_stats = checkpoint_table(
        aggregate_covering_intervals(points, intervals, _SERIES_KEYS)
    )
    return lookup_join(points, late_stats, [*_SERIES_KEYS, "position"]).drop("position")


def _window_boundary_events(
    events: DataFrame, anchors: DataFrame, window: timedelta
) -> DataFrame:
    """Aggregate events per timestamp, emitting one row at window entry and one at expiry."""
    bucket_offset = explode(lit([0, 1])).alias("ahead")
    required_buckets = (
        anchors.select("entity", "bucket").distinct().select("*", bucket_offset)
    )
    required_buckets = checkpoint_if_large(
        required_buckets.withColumn("bucket", expr("bucket - ahead"))
    )
    candidate_events = lookup_join(
        events, required_buckets, ["entity", "bucket"], "inner"
    )
    event_stats = candidate_events.groupBy(
        *_BUCKET_KEYS, "time", "happened", "ahead"
    ).agg(*value_aggregates())
    is_expiry = col("ahead") == 1
    is_late = _is_late(window)
    boundary_columns = {
        "last": expr("(happened, high AS value)"),
        "role": when(is_expiry, _EXPIRES).when(is_late, _EARLIER).otherwise(_ENTERS),
        "bucket": expr("bucket + ahead"),
        "time": when(is_expiry, col("happened") + lit(window)).otherwise(col("time")),
    }
    return (
        event_stats.where(~(is_expiry & is_late))
        .withColumns(boundary_columns)
        .drop("happened", "ahead")
    )


def _window_aggregates() -> list[Column]:
    """Build the cumulative and lookback-window aggregates for each anchor.

    Within a bucket, an anchor's window covers events that enter before it or expire after it.
    Late-event statistics are read from the anchor's own row.
    """
    bucket_window = Window.partitionBy(_BUCKET_KEYS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asc_window = bucket_window.orderBy("time", "role")
    desc_window = bucket_window.orderBy(desc("time"), desc("role"))

    def running_aggregate(
        agg_fn, name: str, window_spec: WindowSpec, *roles: int
    ) -> Column:
        return agg_fn(when(col("role").isin(*roles), col(name))).over(window_spec)

    def partial_aggregates(agg_fn, name: str) -> list[Column]:
        current_bucket_agg = running_aggregate(agg_fn, name, asc_window, _ENTERS)
        return [
            current_bucket_agg,
            running_aggregate(agg_fn, name, desc_window, _EXPIRES),
            col(name),
        ]

    def sum_partials(name: str) -> Column:
        return sum(map(zeroifnull, partial_aggregates(F.sum, name)))

    last_event = running_aggregate(F.max, "last", asc_window, _EARLIER, _ENTERS)
    return [
        running_aggregate(F.sum, "events", asc_window, _EARLIER, _ENTERS).alias(
            "event_count"
        ),
        last_event["happened"].alias("last_time"),
        last_event["value"].alias("last_value"),
        sum_partials("events").alias("recent_count"),
        least(*partial_aggregates(F.min, "low")).alias("recent_min"),
        greatest(*partial_aggregates(F.max, "high")).alias("recent_max"),
        try_divide(sum_partials("total"), sum_partials("filled")).alias("recent_mean"),
    ]
