import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, spark_partition_id

from tests.compare import assert_rows, values
from wardset.operators import cohort
from wardset.operators.groups import earliest_per_group, latest_per_entity
from wardset.operators.ranking import sort_table

START = datetime(2150, 1, 1)
STAY_DETAIL_SCHEMA = """
    subject_id long, hadm_id long, stay_id long, gender string, race string, admission_age double,
    hospstay_seq long, icustay_seq long, los_icu double, icu_intime timestamp_ntz,
    icu_outtime timestamp_ntz
"""


def make_stay_row(subject_id: int, seconds: float = 48 * 3600, **overrides) -> tuple:
    row = {
        "subject_id": subject_id,
        "hadm_id": 10,
        "stay_id": 100,
        "gender": "F",
        "race": None,
    }
    row |= {"admission_age": 40.5, "hospstay_seq": 1, "icustay_seq": 1, "los_icu": 2.0}
    row |= {"icu_intime": START, "icu_outtime": START + timedelta(seconds=seconds)}
    return tuple((row | overrides).values())


def test_cohort_rules_at_boundary_values(spark, table):
    included_rows = [
        make_stay_row(0),
        make_stay_row(1, admission_age=15.0),
        make_stay_row(2, 36 * 3600 + 1, los_icu=1.5),
    ]
    included_rows.append(
        make_stay_row(3, 36 * 3600 + 1, icu_intime=START + timedelta(seconds=0.9))
    )
    excluded_rows = [
        make_stay_row(4, 36 * 3600 + 0.9),
        make_stay_row(4, 240 * 3600),
        make_stay_row(5),
        *(make_stay_row(4, **{name: 2}) for name in ("hospstay_seq", "icustay_seq")),
        *(
            make_stay_row(4, **{name: None})
            for name in ("hadm_id", "stay_id", "los_icu", "icu_outtime")
        ),
        *(make_stay_row(4, admission_age=age) for age in (14.6, math.nan, None)),
        *(make_stay_row(4, los_icu=days) for days in (1.49, math.nan)),
    ]
    imaged_subjects_df = spark.range(5).toDF("subject_id")
    cohort_df = cohort.select_cohort(
        table(STAY_DETAIL_SCHEMA, *included_rows, *excluded_rows),
        imaged_subjects_df,
        cohort.CohortRules(),
    )
    assert_rows(
        cohort_df,
        [(n, 10, 100, "F", age, None) for n, age in enumerate([41, 15, 41, 41])],
    )


def test_latest_row_breaks_ties_with_nulls_last(table):
    rows = [
        (1, 1, "a"),
        (1, 2, None),
        (1, 2, "c"),
        (1, 2, "b"),
        (1, None, "a"),
        (2, None, None),
    ]
    latest_df = latest_per_entity(
        table("id int, seq int, name string", *rows), "id", "seq", ["name"]
    )
    assert_rows(latest_df, [(1, 2, "b"), (2, None, None)])


def test_earliest_row_puts_nulls_first(table):
    df = table(
        "id int, day int, name string", (1, 1, "a"), (1, None, "c"), (1, None, "b")
    )
    assert_rows(
        earliest_per_group(df, "id", [col("day"), col("name")]), [(1, None, "b")]
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_scope_to_cohort_matches_keys_independently_ignoring_column_case(
    table, spark_settings, threshold
):
    cohort_df = table(
        "subject_id long, hadm_id long, stay_id long", (1, 10, 5), *[(2, 20, 6)] * 2
    )
    expected = [(1, 10), (1, 10), (1, 20)]
    df = table("SUBJECT_ID int, hadm_id long", *expected, (1, 30), (1, None), (3, 10))
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        scoped_df = cohort.scope_to_cohort(df, cohort_df)
        assert scoped_df.columns == ["subject_id", "hadm_id"]
        assert_rows(scoped_df, expected)
        assert_rows(
            cohort.scope_to_cohort(table("itemid int", (7,)), cohort_df), [(7,)]
        )


@pytest.mark.parametrize(
    ("limit", "size"),
    [(3, 3), (-1, 20_000), (0, 120_000), (-5, 120_000), (110_000, 110_000)],
)
def test_limit_keeps_smallest_keys(spark, limit, size):
    limited_df = cohort.limit_cohort(spark.range(120_000, 0, -1), "id", limit)
    assert tuple(limited_df.agg(count("*"), F.max("id")).first()) == (size, size)


def test_sort_spreads_skewed_key_across_partitions_in_order(spark, large_scale):
    skewed_df = spark.range(4000).select(least("id", lit(100)).alias("key"))
    sorted_df = sort_table(skewed_df, ["key"])
    assert [row.key for row in sorted_df.collect()] == values(skewed_df, "key")
    assert max(values(sorted_df.groupBy(spark_partition_id()).count(), "count")) < 1500


@pytest.mark.parametrize("limit", [1, 1_000, 1_001])
def test_limit_counts_distinct_keys_at_every_size(spark, limit):
    duplicated_df = spark.range(3_000).selectExpr("id DIV 2 AS key")
    assert values(cohort.limit_cohort(duplicated_df, "key", limit), "key") == sorted(
        [*range(limit)] * 2
    )
