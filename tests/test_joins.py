"""Test that ``lookup_join`` returns the same rows as a plain join for every join strategy."""

from itertools import product

import pytest

from tests.compare import assert_rows
from wardset.operators.joins import lookup_join

JOIN_KEYS = [-1, 0, 1, None]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("kind", "threshold"), [("long", "10m"), ("int", "10m"), ("int", "-1")]
)
def test_lookup_join_matches_plain_join(table, spark_settings, how, kind, threshold):
    df = table(f"note string, a {kind}, b long", *product("xx", JOIN_KEYS, JOIN_KEYS))
    lookup = table(
        "b long, a long, n int", (0, 1, 5), (-1, -1, 6), (None, 1, 7), (None, None, 8)
    )
    expected = df.join(lookup, ["a", "b"], how)
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        actual = lookup_join(df, lookup, ["a", "b"], how)
        assert actual.columns[:3] == df.columns and set(actual.columns) == set(
            expected.columns
        )
        assert_rows(actual, expected.select(actual.columns).collect())


def test_shuffled_lookup_join_avoids_column_name_collisions(table, large_scale):
    df = table("key long, _marker string", (1, "mine"))
    lookup = table("key long, n int", (1, 5))
    assert_rows(lookup_join(df, lookup, ["key"]), [(1, "mine", 5)])
