from datetime import datetime

import pytest

from tests.compare import assert_matches_sql, assert_rows
from wardset.clinical.database import Database
from wardset.clinical.recording import (
    KNOWN_TIME,
    open_with_recording_times,
    with_known_time,
)
from wardset.clinical.settings import Settings
from wardset.operators.annotations import TableKeys, annotate_table, table_keys
from wardset.plans.features import recorded_history_features
from wardset.plans.features_sql import RECORDED_HISTORIES

EARLY = datetime(2150, 1, 1)
LATE = datetime(2150, 1, 2)
ORDER_SCHEMA = "orderid long, starttime timestamp_ntz, StoreTime timestamp_ntz"
KEYS = TableKeys("orderid", {}, "starttime")


def test_known_time_is_later_of_event_time_and_recording_time(spark, table):
    rows = [(1, EARLY, LATE), (2, LATE, EARLY), (3, EARLY, None), (4, None, LATE)]
    db = Database(
        spark, {"procedureevents": annotate_table(table(ORDER_SCHEMA, *rows), KEYS)}
    )
    result = with_known_time(db, "procedureevents")
    assert table_keys(result) == TableKeys("orderid", {}, KNOWN_TIME)
    assert_rows(
        result.select("orderid", KNOWN_TIME),
        [(1, LATE), (2, LATE), (3, EARLY), (4, None)],
    )


def test_rejects_table_without_storetime_column(spark, table):
    orders = annotate_table(table(ORDER_SCHEMA).drop("StoreTime"), KEYS)
    with pytest.raises(ValueError, match="procedureevents has no storetime"):
        with_known_time(Database(spark, {"procedureevents": orders}), "procedureevents")


def test_saved_database_with_recording_times_produces_same_features(
    spark, hospital, tmp_path
):
    settings = Settings(tables=("studies", "chartevents", "procedureevents"))
    open_with_recording_times(spark, hospital, settings).save(str(tmp_path))
    features = recorded_history_features(spark, str(tmp_path))
    assert_matches_sql(features, RECORDED_HISTORIES, hospital)
