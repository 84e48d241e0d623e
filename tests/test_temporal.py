"""Test the bucketed look-ahead operators against a brute-force scan of all anchor-event pairs."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import assert_rows
from wardset.operators import temporal

TIMELINE = temporal.Timeline("who", "at", "start")
ANCHOR_SCHEMA = "who int, at timestamp_ntz"
EVENT_SCHEMA = "who int, start timestamp_ntz, kind string"
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)

entities = st.sampled_from([1, 1, 1, 2, None])
timestamps = st.sampled_from(
    [None]
    + [
        datetime(1970, 1, 1) + timedelta(hours=6 * step) + TICK * ticks
        for step in range(-6, 6)
        for ticks in (-1, 0, 1)
    ]
)
anchor_rows = st.lists(st.tuples(entities, timestamps), min_size=30, max_size=60)
event_rows = st.lists(
    st.tuples(entities, timestamps, st.sampled_from("ab")), min_size=3, max_size=12
)
horizons = st.sampled_from([timedelta(hours=hours) for hours in (6, 7, 24, 48)])
hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def get_events_in_horizon(
    anchor: tuple, events: list[tuple], horizon: timedelta
) -> list[tuple]:
    entity, anchor_time = anchor[:2]
    candidates = [
        event
        for event in events
        if None not in (entity, anchor_time, event[1]) and event[0] == entity
    ]
    return [
        event for event in candidates if anchor_time < event[1] <= anchor_time + horizon
    ]


@pytest.mark.parametrize("measure_first", [False, True])
def test_window_excludes_anchor_time_and_includes_horizon_end(table, measure_first):
    event_ts = datetime(2024, 3, 10, 2, 30)
    expected = {
        event_ts: 0,
        event_ts + TICK: 0,
        event_ts - TICK: 1,
        event_ts - DAY: 1,
        event_ts - DAY - TICK: 0,
    }
    anchors = table(ANCHOR_SCHEMA, *((1, ts) for ts in expected), (2, event_ts - TICK))
    events = table(EVENT_SCHEMA, (1, event_ts, "a"))
    flagged = temporal.flag_future_event(
        anchors, events, TIMELINE, DAY, "flag", measure_first
    )
    assert_rows(
        flagged, [(1, *case) for case in expected.items()] + [(2, event_ts - TICK, 0)]
    )


@hypothesis_settings
@given(anchor_rows, event_rows, horizons)
def test_flags_pairs_counts_and_kinds_match_brute_force(
    table, anchors, events, horizon
):
    inputs = (
        table(ANCHOR_SCHEMA, *anchors),
        table(EVENT_SCHEMA, *events),
        TIMELINE,
        horizon,
    )
    expected = [
        (anchor, get_events_in_horizon(anchor, events, horizon)) for anchor in anchors
    ]
    assert_rows(
        temporal.flag_future_event(*inputs, "flag"),
        [(*a, int(bool(matches))) for a, matches in expected],
    )
    assert_rows(
        temporal.count_future_events(*inputs, "n"),
        [(*a, len(matches)) for a, matches in expected],
    )
    assert_rows(
        temporal.join_future_events(*inputs),
        [(*a, *event[1:]) for a, matches in expected for event in matches],
    )
    assert_rows(
        temporal.future_event_kinds(*inputs, "kind"),
        [
            (*a, kind)
            for a, matches in expected
            for kind in {event[2] for event in matches}
        ],
    )


def test_join_with_skewed_time_bucket_matches_brute_force(table):
    times = [datetime(2150, 1, 1) + timedelta(minutes=11 * n) for n in range(300)]
    anchors = [(1, ts) for ts in times] + [(2, times[0])] * 70 + [(1, None)] * 70
    events = [(entity, ts, "a") for entity in (1, 2) for ts in times[::9]]
    tables = table(ANCHOR_SCHEMA, *anchors), table(EVENT_SCHEMA, *events)
    pairs = temporal.join_future_events(*tables, TIMELINE, DAY)
    assert_rows(
        pairs,
        [
            (*a, *event[1:])
            for a in anchors
            for event in get_events_in_horizon(a, events, DAY)
        ],
    )


@hypothesis_settings
@given(anchor_rows, event_rows)
def test_multi_horizon_flags_match_brute_force(table, anchors, events):
    hours = [6, 7, 24, 48]
    flagged = temporal.flag_by_horizon(
        table(ANCHOR_SCHEMA, *anchors),
        table(EVENT_SCHEMA, *events),
        TIMELINE,
        hours,
        "flag",
    )
    expected = [
        (a, n, get_events_in_horizon(a, events, timedelta(hours=n)))
        for a in anchors
        for n in hours
    ]
    assert_rows(
        flagged, [(*anchor, n, int(bool(matches))) for anchor, n, matches in expected]
    )


@hypothesis_settings
@given(event_rows, horizons)
def test_flag_future_self_ignores_current_row_and_its_duplicates(
    table, events, horizon
):
    flags = {kind: col("kind") == kind for kind in "ab"}
    flagged = temporal.flag_future_self(
        table(EVENT_SCHEMA, *events * 2), "who", "start", horizon, flags
    )

    def build_expected_row(row: tuple) -> tuple:
        kinds = {event[2] for event in get_events_in_horizon(row, events, horizon)}
        return (*row, int("a" in kinds), int("b" in kinds))

    assert_rows(flagged, [build_expected_row(row) for row in events * 2])


@pytest.mark.parametrize("horizon", [timedelta(0), -DAY, timedelta(seconds=1.5)])
def test_rejects_invalid_horizons(table, horizon):
    with pytest.raises(ValueError, match="whole seconds"):
        temporal.join_future_events(
            table(ANCHOR_SCHEMA), table(EVENT_SCHEMA), TIMELINE, horizon
        )
