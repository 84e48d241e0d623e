"""DuckDB reference queries used to test the database jobs' reports."""

from typing import NamedTuple

from wardset.plans.cohort_sql import cohort
from wardset.plans.extraction_sql import (
    IS_COHORT_EVENT,
    IS_NUMERIC_VALUE,
    WITH_TABLES,
    with_tables,
)
from wardset.plans.splits_sql import WITH_CUTOFFS, cutoffs_sql


class BuiltTable(NamedTuple):
    name: str
    rows: str
    primary_key: str | None
    foreign_keys: list[str]
    time: str | None


_EVENT_KEYS = ["hadm_id", "itemid", "stay_id", "subject_id"]
BUILT_TABLES = (
    BuiltTable("patients", "patients", "subject_id", [], None),
    BuiltTable("icustays", "stays", "stay_id", ["hadm_id", "subject_id"], "intime"),
    BuiltTable("admissions", "visits", "hadm_id", ["subject_id"], None),
    BuiltTable("procedureevents", "procedures", "orderid", _EVENT_KEYS, "starttime"),
    BuiltTable("d_items", "items", "itemid", [], None),
    BuiltTable("chartevents", "measurements", None, _EVENT_KEYS, "charttime"),
    BuiltTable("studies", "studies", "study_id", ["subject_id"], "study_time"),
    BuiltTable("findings", "findings", None, ["study_id", "subject_id"], None),
)
OWNING_TABLES = {
    table.primary_key: table for table in BUILT_TABLES if table.primary_key
}


def _profile_sql(table: BuiltTable) -> str:
    return f"""
        SELECT '{table.name}' AS table_name, count(*) AS row_count,
               nullif('{table.primary_key or ""}', '') AS primary_key,
               {table.foreign_keys}::VARCHAR[] AS foreign_keys,
               nullif('{table.time or ""}', '') AS time_column,
               min({table.time or "NULL"})::TIMESTAMP AS first_time,
               max({table.time or "NULL"})::TIMESTAMP AS last_time
        FROM {table.rows}
    """


WITH_PROFILES = f"{WITH_TABLES}, profiles AS ({' UNION ALL '.join(map(_profile_sql, BUILT_TABLES))})"

BUILT_DATABASE = f"""
    {WITH_PROFILES}
    SELECT * EXCLUDE (first_time, last_time) FROM profiles, ({cutoffs_sql("studies", "study_time")})
"""

RELOADED_DATABASE = f"""
    {WITH_PROFILES}
    SELECT profiles.*, val_timestamp AS stay_val_timestamp, test_timestamp AS stay_test_timestamp
    FROM profiles, ({cutoffs_sql("stays", "intime")})
"""


_EARLIER_PROFILES = " UNION ALL ".join(
    _profile_sql(table._replace(rows=f"earlier_{table.rows}")) for table in BUILT_TABLES
)

DATABASE_BEFORE_TEST = f"""
    {WITH_CUTOFFS},
    earlier_items AS (FROM items),
    earlier_procedures AS (
        FROM procedureevents t, cutoffs WHERE {IS_COHORT_EVENT}
        AND starttime < test_timestamp AND coalesce(storetime, starttime) < test_timestamp
    ),
    earlier_measurements AS (
        FROM chartevents t, cutoffs WHERE {IS_COHORT_EVENT} AND {IS_NUMERIC_VALUE}
        AND charttime < test_timestamp AND coalesce(storetime, charttime) < test_timestamp
    ),
    earlier_studies AS (FROM studies, cutoffs WHERE study_time < test_timestamp),
    earlier_findings AS (FROM findings SEMI JOIN earlier_studies USING (study_id)),
    earlier_events AS (
        SELECT subject_id, stay_id FROM earlier_procedures
        UNION SELECT subject_id, stay_id FROM earlier_measurements
    ),
    earlier_stays AS (
        FROM stays s, cutoffs WHERE coalesce(intime < test_timestamp, EXISTS (
            FROM earlier_events e WHERE e.subject_id = s.subject_id AND e.stay_id = s.stay_id
        ))
    ),
    earlier_visits AS (
        FROM visits WHERE hadm_id IN (
            SELECT hadm_id FROM admissions, cutoffs WHERE admittime < test_timestamp
        )
    ),
    earlier_patients AS (
        FROM patients WHERE subject_id IN (
            SELECT subject_id FROM earlier_events UNION SELECT subject_id FROM earlier_stays
            UNION SELECT subject_id FROM earlier_visits UNION SELECT subject_id FROM earlier_studies
            UNION SELECT subject_id FROM earlier_findings
        )
    )
    SELECT table_name, row_count, last_time FROM ({_EARLIER_PROFILES})
"""


def _rebuilt_table_sql(
    table_name: str, row_source: str, schema_source: str, time_col: str = ""
) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, count(*) AS row_count,
               (SELECT list_sort(list(column_name)) FROM (DESCRIBE FROM {schema_source})) AS column_names,
               nullif('{time_col}', '') AS time_column
        FROM {row_source}
    """


OLDER_PATIENTS_DATABASE = with_tables(cohort(65, 24, 120)) + " UNION ALL ".join(
    [
        _rebuilt_table_sql("patients", "patients", "patients"),
        _rebuilt_table_sql("icustays", "stays", "stays", "intime"),
        _rebuilt_table_sql(
            "admissions", "visits", "admissions SELECT * EXCLUDE deathtime", "admittime"
        ),
        _rebuilt_table_sql(
            "procedureevents", "procedures", "procedureevents", "starttime"
        ),
        _rebuilt_table_sql("d_items", "items", "d_items"),
        _rebuilt_table_sql(
            "chartevents",
            "measurements",
            "chartevents SELECT * EXCLUDE value",
            "charttime",
        ),
    ]
)
