"""DuckDB reference queries for the cohort tables, used to test the extraction jobs."""

from wardset.plans.cohort_sql import PATIENTS

# Every image with its timestamp and its row number within the study.
TIMED_IMAGES = """
    SELECT * EXCLUDE (clock),
        CASE WHEN studydate BETWEEN 10000000 AND 99999999 AND clock >= 0
              AND clock // 10000 <= 23 AND clock // 100 % 100 <= 59 AND clock % 100 <= 60
        THEN try_strptime(studydate::VARCHAR, '%Y%m%d')
             + to_seconds(clock // 10000 * 3600 + clock // 100 % 100 * 60 + clock % 100)
        END AS image_time,
        row_number() OVER (
            PARTITION BY study_id
            ORDER BY studydate NULLS FIRST, nullif(studytime, 'nan') NULLS FIRST, dicom_id
        ) AS place
    FROM (SELECT *, try_cast(round(studytime) AS BIGINT) AS clock FROM cxr_metadata)
"""

IS_NUMERIC_VALUE = "NOT isnan(valuenum) AND value = valuenum::VARCHAR"


def _keys_exist_sql(table: str, *keys: str) -> str:
    return " AND ".join(f"t.{key} IN (SELECT {key} FROM {table})" for key in keys)


def with_tables(patients_sql: str = PATIENTS) -> str:
    """Build a WITH clause that filters the tables to the given patients."""
    all_keys = ("subject_id", "hadm_id", "stay_id")
    return f"""
    WITH patients AS ({patients_sql}),
    stays AS (
        SELECT t.subject_id, t.hadm_id, t.stay_id, intime, first_careunit, los_icu
        FROM icustays t JOIN icustay_detail d ON d.stay_id = t.stay_id
        WHERE los_icu IS NOT NULL AND {_keys_exist_sql("patients", *all_keys)}
    ),
    visits AS (
        SELECT hadm_id, subject_id, admission_type, admission_location, insurance, marital_status
        FROM admissions t WHERE {_keys_exist_sql("stays", "subject_id", "hadm_id")}
    ),
    procedures AS (
        SELECT orderid, subject_id, hadm_id, stay_id, coalesce(caregiver_id, 0) AS caregiver_id,
               itemid, starttime, value, valueuom, coalesce(isopenbag, 0)::BIGINT AS isopenbag,
               statusdescription
        FROM procedureevents t WHERE {_keys_exist_sql("stays", *all_keys)}
    ),
    items AS (SELECT * EXCLUDE (abbreviation) FROM d_items),
    measurements AS (
        SELECT subject_id, hadm_id, stay_id, coalesce(caregiver_id, 0) AS caregiver_id, itemid,
               charttime, valuenum, valueuom, coalesce(warning, 0)::BIGINT AS warning
        FROM chartevents t WHERE {IS_NUMERIC_VALUE} AND {_keys_exist_sql("stays", *all_keys)}
    ),
    studies AS (
        SELECT dicom_id, subject_id, study_id, exam_description, image_time AS study_time
        FROM ({TIMED_IMAGES}) t WHERE {_keys_exist_sql("stays", "subject_id")}
        QUALIFY place = min(place) OVER (PARTITION BY study_id)
    ),
    findings AS (
        SELECT subject_id, nullif(COLUMNS(* EXCLUDE (subject_id, study_id)), 'nan'), study_id
        FROM cxr_findings t
        WHERE {_keys_exist_sql("stays", "subject_id")} AND {_keys_exist_sql("studies", "study_id")}
    )
    """


WITH_TABLES = with_tables()
IS_COHORT_EVENT = _keys_exist_sql("stays", "subject_id", "hadm_id", "stay_id")

# Additional CTEs: the cohort's events, with the time at which each became known.
KNOWN_EVENTS = f"""
    known_measurements AS (
        SELECT *, if(storetime > charttime, storetime, charttime) AS known_time
        FROM chartevents t WHERE {IS_COHORT_EVENT} AND {IS_NUMERIC_VALUE}
    ),
    known_procedures AS (
        SELECT *, if(storetime > starttime, storetime, starttime) AS known_time
        FROM procedureevents t WHERE {IS_COHORT_EVENT}
    )
"""

STAYS = f"{WITH_TABLES} FROM stays"
ADMISSIONS = f"{WITH_TABLES} FROM visits"
PROCEDURES = f"{WITH_TABLES} FROM procedures"
ITEMS = f"{WITH_TABLES} FROM items"
MEASUREMENTS = f"{WITH_TABLES} FROM measurements"
STUDIES = f"{WITH_TABLES} FROM studies"
FINDINGS = f"{WITH_TABLES} FROM findings"
