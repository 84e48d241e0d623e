"""DuckDB reference queries used to test the cohort jobs."""

STAY_SECONDS = "date_diff('second', date_trunc('second', icu_intime), date_trunc('second', icu_outtime))"


def stay_qualifies(min_age: object, min_hours: object, max_hours: object) -> str:
    """Build the ``icustay_detail`` eligibility predicate. Bounds may be numbers or column names."""
    return f"""
        hadm_id IS NOT NULL AND stay_id IS NOT NULL AND hospstay_seq = 1 AND icustay_seq = 1
        AND admission_age >= {min_age} AND NOT isnan(admission_age)
        AND los_icu >= {min_hours} / 24 AND NOT isnan(los_icu)
        AND {STAY_SECONDS} > {min_hours} * 3600 AND {STAY_SECONDS} < {max_hours} * 3600
        AND subject_id IN (SELECT subject_id FROM cxr_metadata)
    """


def cohort(min_age: int, min_hours: int, max_hours: int) -> str:
    """Build the query for the patients table with the given inclusion criteria."""
    return f"""
        SELECT subject_id, hadm_id, stay_id, gender, round(admission_age) AS age, race
        FROM icustay_detail
        WHERE {stay_qualifies(min_age, min_hours, max_hours)}
        QUALIFY row_number() OVER (
            PARTITION BY subject_id ORDER BY stay_id, hadm_id, admission_age, gender, race) = 1
    """


PATIENTS = cohort(15, 36, 240)

PATIENTS_BY_LIMIT = f"""
    WITH patients AS ({PATIENTS})
    (SELECT 50 AS patients_limit, * FROM patients ORDER BY subject_id LIMIT 50)
    UNION ALL (SELECT -1, * FROM patients ORDER BY subject_id LIMIT 20000)
    UNION ALL (SELECT 0, * FROM patients)
"""

ATTRITION = f"""
    WITH s0 AS (FROM icustay_detail),
    s1 AS (FROM s0 WHERE hadm_id IS NOT NULL AND stay_id IS NOT NULL),
    s2 AS (FROM s1 WHERE hospstay_seq = 1 AND icustay_seq = 1),
    s3 AS (FROM s2 WHERE admission_age >= 15 AND NOT isnan(admission_age)),
    s4 AS (FROM s3 WHERE los_icu >= 1.5 AND NOT isnan(los_icu)),
    s5 AS (FROM s4 WHERE {STAY_SECONDS} > 36 * 3600 AND {STAY_SECONDS} < 240 * 3600),
    s6 AS (FROM s5 WHERE subject_id IN (SELECT subject_id FROM cxr_metadata)),
    s7 AS (SELECT DISTINCT subject_id FROM s6)
""" + " UNION ALL ".join(
    f"SELECT {step} AS step, count(*) AS row_count, count(DISTINCT subject_id) AS patient_count "
    f"FROM s{step}"
    for step in range(8)
)

SIZES_BY_RULES = f"""
    WITH rules AS (
        FROM (VALUES (15), (18), (65)) a(min_age), (VALUES (12), (24), (36)) b(min_hours),
             (VALUES (120), (240)) c(max_hours)
    ),
    members AS (
        SELECT DISTINCT rules.*, subject_id FROM rules, icustay_detail
        WHERE {stay_qualifies("min_age", "min_hours", "max_hours")}
    )
    SELECT min_age, min_hours, max_hours, count(DISTINCT subject_id) AS patient_count,
           count(DISTINCT study_id) AS study_count, count(dicom_id) AS image_count
    FROM rules
    LEFT JOIN members USING (min_age, min_hours, max_hours)
    LEFT JOIN cxr_metadata USING (subject_id)
    GROUP BY ALL
"""
