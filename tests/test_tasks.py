"""Test the three prediction tasks against hand-computed labels."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from tests.compare import assert_rows, values
from wardset.clinical.database import Database
from wardset.clinical.tasks import PNEUMONIA, PROCEDURE_LINKS, VENTILATION
from wardset.operators.annotations import TableKeys, table_keys
from wardset.operators.labels import MAX_INLINE_CODES, filter_by_code_label

STUDY_SCHEMA = "study_id long, subject_id long, study_time timestamp_ntz"
PROCEDURE_SCHEMA = "subject_id long, starttime timestamp_ntz, itemid long"
ITEMS = [(900, "Non-Invasive Ventilation"), (500, "Invasive Ventilation"), (700, None)]


def at_hour(hours: float) -> datetime:
    return datetime(2150, 1, 1) + timedelta(hours=hours)


@pytest.fixture
def database(spark, table):
    def build(studies, procedures=(), findings=()) -> Database:
        tables = {
            "studies": table(STUDY_SCHEMA, *studies),
            "procedureevents": table(PROCEDURE_SCHEMA, *procedures),
            "findings": table("study_id long, Pneumonia double", *findings),
            "d_items": table("itemid long, label string", *ITEMS),
        }
        return Database(spark, tables)

    return build


def test_ventilation_requires_exact_label_and_keeps_simultaneous_studies(database):
    db = database(
        studies=[
            (1, 1, at_hour(0)),
            (2, 1, at_hour(0)),
            (3, 2, at_hour(0)),
            (4, 1, None),
        ],
        procedures=[
            (1, at_hour(24), 500),
            (2, at_hour(1), 900),
            (2, None, 500),
            (2, at_hour(0), 500),
        ],
    )
    labels = VENTILATION.table(db)
    assert_rows(labels, [(at_hour(0), 1, 1), (at_hour(0), 1, 1), (at_hour(0), 2, 0)])
    assert table_keys(labels) == TableKeys(
        None, {"subject_id": "patients"}, "study_time"
    )
    short_horizon_task = replace(
        VENTILATION, horizon=timedelta(hours=23), target="soon"
    )
    assert values(short_horizon_task.table(db), "soon") == [0, 0, 0]


def test_unknown_labels_warn_and_return_zeros(database):
    db = database(studies=[(1, 1, at_hour(0))], procedures=[(1, at_hour(1), 500)])
    with pytest.warns(UserWarning, match="Dialysis"):
        labels = replace(VENTILATION, labels=("Dialysis",)).table(db)
    assert_rows(labels, [(at_hour(0), 1, 0)])


def test_label_filter_keeps_all_codes_when_inline_limit_is_exceeded(spark):
    dictionary = spark.range(2 * MAX_INLINE_CODES).selectExpr("id", "'Scan' AS label")
    events = spark.range(3 * MAX_INLINE_CODES)
    assert (
        filter_by_code_label(events, dictionary, "id", ["Scan"]).count()
        == 2 * MAX_INLINE_CODES
    )


def test_progression_uses_only_future_findings(database):
    days = {1: 0, 2: 7, 3: 9, 4: 10, 5: 15}
    db = database(
        studies=[(study, 1, at_hour(24 * day)) for study, day in days.items()],
        findings=[(1, 0.0), (2, -1.0), (4, None), (5, 1.0), (5, 0.0)],
    )
    expected = [(0, 1), (7, 0), (10, 1), (15, 0), (15, 0)]
    assert_rows(
        PNEUMONIA.table(db), [(at_hour(24 * day), 1, label) for day, label in expected]
    )
    assert (
        sum(values(replace(PNEUMONIA, uncertain="zeros").table(db), PNEUMONIA.target))
        == 1
    )


def test_procedure_links_keep_duplicates_and_double_for_simultaneous_studies(database):
    procedures = [
        (subject, at_hour(1), code)
        for subject in (1, 2)
        for code in (900, 500, 900, 999)
    ]
    db = database(
        studies=[
            (1, 1, at_hour(0)),
            (2, 2, at_hour(0)),
            (3, 2, at_hour(0)),
            (4, 3, at_hour(0)),
            (5, 4, at_hour(0)),
        ],
        procedures=[*procedures, (3, at_hour(1), 999)],
    )
    links = PROCEDURE_LINKS.table(db)
    assert_rows(
        links, [(at_hour(0), 1, [0, 2, 2]), (at_hour(0), 2, [0, 0, 2, 2, 2, 2])]
    )
    assert table_keys(links).foreign_keys == {
        "subject_id": "patients",
        "itemid": "d_items",
    }
    assert values(PROCEDURE_LINKS.table(db, distinct=True), "itemid") == [
        [0, 2],
        [0, 2],
    ]
