import random
from datetime import datetime, timedelta
from statistics import fmean

import pytest

from tests.compare import assert_rows
from wardset.operators.history import summarize_history
from wardset.operators.temporal import Timeline

ANCHOR_SCHEMA = "id long, who long, seen timestamp_ntz"
EVENT_SCHEMA = "who long, code string, at timestamp_ntz, x double"
RECORDED_EVENT_SCHEMA = f"{EVENT_SCHEMA}, entered timestamp_ntz"
TIMELINE = Timeline("who", "seen", "at")


def reference_history(anchors: list, events: list, window: timedelta) -> list[tuple]:
    rows = []
    for anchor_id, key, as_of in anchors:
        matched = [
            e
            for e in events
            if None not in (key, as_of, e[2]) and e[0] == key and e[2] <= as_of
        ]
        for code in {event[1] for event in matched}:
            history = [
                (ts, x) for _, event_code, ts, x in matched if event_code == code
            ]
            last_ts = max(ts for ts, _ in history)
            last_value = max(
                (x for ts, x in history if ts == last_ts and x is not None),
                default=None,
            )
            recent = [x for ts, x in history if as_of - ts < window]
            non_null = [x for x in recent if x is not None]
            stats = (
                (min(non_null), max(non_null), fmean(non_null))
                if non_null
                else (None,) * 3
            )
            rows.append(
                (
                    anchor_id,
                    key,
                    as_of,
                    code,
                    len(history),
                    last_ts,
                    last_value,
                    len(recent),
                    *stats,
                )
            )
    return rows


@pytest.mark.parametrize("hours", [5, 24])
def test_history_matches_brute_force(table, large_scale, hours):
    rng = random.Random(hours)

    def random_key() -> int | None:
        return rng.choice([1, 1, 1, 2, 3, None])

    def random_time() -> datetime | None:
        offset = timedelta(
            hours=rng.randrange(150), microseconds=rng.choice([-1, 0, 0, 1])
        )
        return datetime(1969, 12, 29) + offset if rng.random() < 0.95 else None

    anchors = [(n, random_key(), random_time()) for n in range(200)]
    anchors += anchors[:5]
    values = [None, None, *map(float, range(9))]
    events = [
        (random_key(), code, random_time(), rng.choice(values))
        for code in ["a", "b", None] * 300
    ]
    events += [*events[:50], (1, "once", datetime(1900, 1, 1), None)]
    window = timedelta(hours=hours)
    inputs = table(ANCHOR_SCHEMA, *anchors), table(EVENT_SCHEMA, *events)
    actual = summarize_history(*inputs, TIMELINE, ["code"], "x", window)
    assert_rows(actual, reference_history(anchors, events, window))


@pytest.mark.parametrize("hours", [5, 24])
def test_history_with_recorded_time_matches_brute_force(table, large_scale, hours):
    rng = random.Random(hours)
    window = timedelta(hours=hours)

    def random_offset(min_hours: int, max_hours: int) -> timedelta:
        return timedelta(
            hours=rng.randint(min_hours, max_hours),
            microseconds=rng.choice([-1, 0, 0, 1]),
        )

    def random_event(code: str | None) -> tuple:
        ts = start + random_offset(0, 150)
        recorded_at = rng.choice(
            [None, ts, ts + random_offset(-2, hours), ts + random_offset(0, 3 * hours)]
        )
        value = rng.choice([None, float(rng.randrange(1_000))])
        return (
            rng.choice([1, 1, 2, None]),
            code,
            rng.choice([ts] * 19 + [None]),
            value,
            recorded_at,
        )

    start = datetime(1969, 12, 29)
    anchors = [
        (n, rng.choice([1, 1, 2, 3]), start + random_offset(0, 170)) for n in range(200)
    ]
    anchors += anchors[:5]
    events = [random_event(code) for code in ["a", "b", None] * 300]
    events += events[:50]
    inputs = table(ANCHOR_SCHEMA, *anchors), table(RECORDED_EVENT_SCHEMA, *events)
    actual = summarize_history(
        *inputs, TIMELINE, ["code"], "x", window, recorded="entered"
    )

    expected = []
    for anchor in anchors:
        visible = [
            e
            for *e, recorded_at in events
            if recorded_at is None or recorded_at <= anchor[2]
        ]
        expected += reference_history([anchor], visible, window)
    assert_rows(actual, expected)


@pytest.mark.parametrize("recorded", [None, "entered"])
def test_empty_events_table_returns_no_rows(table, recorded):
    inputs = table(ANCHOR_SCHEMA, (1, 1, datetime(2150, 1, 1))), table(
        RECORDED_EVENT_SCHEMA
    )
    assert_rows(
        summarize_history(*inputs, TIMELINE, ["code"], "x", timedelta(1), recorded), []
    )
