import random

from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tests.compare import assert_rows
from wardset.operators.intervals import aggregate_covering_intervals

POINT_SCHEMA = "who long, position long"
INTERVAL_SCHEMA = "who long, first long, last long, value double"


def test_aggregates_match_brute_force(table, large_scale):
    rng = random.Random(0)
    positions = [None, -(2**63), 2**63 - 1, 2**40, *range(-40, 40)]
    points = [(key, position) for key in (1, 1, 2, 3, None) for position in positions]
    intervals = [
        (
            rng.choice([1, 1, 2, None]),
            *rng.choices(positions, k=2),
            rng.choice([None, rng.random()]),
        )
        for _ in range(300)
    ]
    intervals += [*intervals[:20], (3, 5, 5, 1.0), (3, 6, 7, None), (3, -1, 0, 2.0)]

    expected = []
    for key, position in {point for point in points if None not in point}:
        key_intervals = [
            row for row in intervals if row[0] == key and None not in row[1:3]
        ]
        values = [
            value for _, start, end, value in key_intervals if start <= position <= end
        ]
        non_null = [value for value in values if value is not None]
        stats = (
            (sum(non_null), min(non_null), max(non_null)) if non_null else (None,) * 3
        )
        if values:
            expected.append((key, position, len(values), len(non_null), *stats))
    actual = aggregate_covering_intervals(
        table(POINT_SCHEMA, *points), table(INTERVAL_SCHEMA, *intervals), ["who"]
    )
    assert_rows(actual, expected)


def test_large_value_in_expired_interval_causes_no_precision_loss(table):
    intervals = table(INTERVAL_SCHEMA, (1, 0, 9, 1e300), (1, 1, 12, 0.25))
    actual = aggregate_covering_intervals(
        table(POINT_SCHEMA, (1, 10)), intervals, ["who"]
    )
    assert_rows(actual, [(1, 10, 1, 1, 0.25, 0.25, 0.25)], tolerance=0)


def test_aggregates_billions_of_overlaps_without_materializing_them(spark):
    count = 100_000
    points = spark.range(count).selectExpr("1 AS who", "id AS position")
    intervals = points.selectExpr(
        "who", "position first", f"first + {count} last", "first value"
    )
    actual = aggregate_covering_intervals(points, intervals, ["who"])
    correct_count = count_if(
        expr("events = position + 1 AND low = 0 AND high = position")
    )
    assert_rows(actual.agg(F.count("*"), correct_count), [(count, count)])
