import math
from datetime import date, datetime

import pytest

from tests.compare import assert_rows, values
from wardset.operators import cleaning
from wardset.operators.annotations import (
    TableKeys,
    annotate_table,
    detect_time_column,
    table_keys,
)
from wardset.operators.labels import resolve_uncertain_labels


def test_drop_columns_matches_names_exactly(table):
    df = table("race int, deathtime int, `a.b` int", (1, 2, 3))
    assert cleaning.drop_columns(df, ["Race", "deathtime", "absent"]).columns == [
        "race",
        "a.b",
    ]


def test_canonicalize_key_ignores_case_and_moves_key_last(table):
    df = cleaning.canonicalize_key(
        table("Study_ID int, Finding int", (1, 2)), "study_id"
    )
    assert df.columns == ["Finding", "study_id"]
    assert_rows(df, [(2, 1)])
    with pytest.raises(ValueError, match="stay_id"):
        cleaning.canonicalize_key(df, "stay_id")


def test_normalize_types_preserves_key_string_and_float_nulls_and_is_idempotent(table):
    df = table(
        "key int, `n.a` short, filled float, kept double, text string",
        (None, None, math.nan, math.nan, None),
        (1, 2, None, None, ""),
    )
    normalized_df = cleaning.normalize_types(df, keys=["key"], fill=["filled"])
    assert [dtype for _, dtype in normalized_df.dtypes] == [
        "bigint",
        "bigint",
        "float",
        "double",
        "string",
    ]
    expected = [(None, 0, 0.0, math.nan, None), (1, 2, 0.0, None, "")]
    assert_rows(normalized_df, expected)
    assert_rows(
        cleaning.normalize_types(normalized_df, keys=["key"], fill=["filled"]), expected
    )


def test_coerce_timestamps_matches_by_name_and_skips_numeric_columns(table):
    df = table(
        "StartTime string, chartdate date, candidate_id int, note string",
        ("junk", date(2150, 1, 2), 5, "2150-01-01"),
    )
    assert_rows(
        cleaning.coerce_timestamps(df), [(None, datetime(2150, 1, 2), 5, "2150-01-01")]
    )


@pytest.mark.parametrize(
    ("match", "kept"),
    [("text", [1e-4, 98.6, 1e7]), ("value", [1e-4, 7.4, 80.0, 98.6, 1e7])],
)
def test_numeric_filter(table, match, kept):
    df = table(
        "text string, number double",
        *[
            ("98.6", 98.6),
            ("10000000.0", 1e7),
            ("0.0001", 1e-4),
            ("80", 80.0),
            ("7.40", 7.4),
        ],
        *[
            ("Normal", None),
            ("nan", math.nan),
            (None, 1.0),
            (">100", 100.0),
            ("0.3", 0.1 + 0.2),
        ],
    )
    result = cleaning.filter_numeric_events(df, "text", "number", match)
    assert result.columns == ["number"]
    assert values(result, "number") == kept


@pytest.mark.parametrize(("policy", "uncertain"), [("ones", 1), ("zeros", 0)])
def test_uncertain_findings_are_resolved_by_policy(table, policy, uncertain):
    df = table(
        "id int, edema double", *enumerate([1.0, 0.0, -1.0, None, math.nan, 2.0])
    )
    resolved_df = resolve_uncertain_labels(df, "id", ["edema"], policy)
    assert_rows(resolved_df, list(enumerate([1, 0, uncertain, 0, 0, 2])))


def test_detect_time_column_uses_priority_and_is_case_sensitive(table):
    assert detect_time_column(table("starttime int, charttime int")) == "charttime"
    assert detect_time_column(table("ChartTime int")) is None


def test_annotations_survive_cleaning_and_parquet_and_can_be_replaced(
    spark, table, tmp_path
):
    keys = TableKeys("id", {"owner": "people"}, "intime")
    df = annotate_table(
        table("id int, owner int, intime string", (1, 2, "2150-01-01")), keys
    )
    cleaning.coerce_timestamps(cleaning.normalize_types(df)).write.parquet(
        str(tmp_path / "t")
    )
    saved_df = spark.read.parquet(str(tmp_path / "t"))
    assert table_keys(saved_df) == keys
    assert table_keys(annotate_table(saved_df, TableKeys("owner"))) == TableKeys(
        "owner"
    )
    with pytest.raises(ValueError, match="absent"):
        annotate_table(df, TableKeys("absent"))
