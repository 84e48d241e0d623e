"""DuckDB reference queries used to verify the cleaning jobs in tests."""

from wardset.clinical.schema import FINDINGS
from wardset.plans.extraction_sql import IS_NUMERIC_VALUE

_PARSED_ENTRIES = r"""
    SELECT *, CASE WHEN isfinite(number) THEN number END AS parsed_value
    FROM (
        SELECT *, try_cast(regexp_extract(
            value, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1
        ) AS DOUBLE) AS number
        FROM chartevents
    )
"""

NORMALIZED_PROCEDURES = """
    SELECT * REPLACE (
        coalesce(caregiver_id, 0) AS caregiver_id, coalesce(linkorderid, 0) AS linkorderid,
        coalesce(isopenbag, 0)::BIGINT AS isopenbag, coalesce(nullif(value, 'nan'), 0) AS value)
    FROM procedureevents
"""

ADMISSION_TIMES = r"""
    SELECT hadm_id, admittime, dischtime, deathtime,
           try_cast(regexp_extract(
               COLUMNS('^ed(reg|out)time$'),
               '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?)?) *$', 1
           ) AS TIMESTAMP)
    FROM admissions
"""

PARSED_ENTRIES = f"""
    SELECT subject_id, itemid, charttime, value, parsed_value FROM ({_PARSED_ENTRIES})
"""

MEASUREMENTS_BY_VALUE = f"""
    SELECT subject_id, hadm_id, stay_id, itemid, charttime, valuenum, valueuom
    FROM ({_PARSED_ENTRIES}) WHERE parsed_value = valuenum
"""

NUMERIC_FILTER_COUNTS = f"""
    SELECT itemid, label, count(*) AS row_count,
           count(*) FILTER (NOT isnan(valuenum)) AS with_number,
           count(*) FILTER ({IS_NUMERIC_VALUE}) AS kept_by_text,
           count(*) FILTER (parsed_value = valuenum) AS kept_by_value
    FROM ({_PARSED_ENTRIES}) LEFT JOIN d_items USING (itemid)
    GROUP BY ALL
"""

_RESOLVED_COLUMNS = ", ".join(
    f"CASE WHEN {name} = -1 THEN uncertain ELSE coalesce(nullif({name}, 'nan'), 0) END AS {name}"
    for name in FINDINGS
)
RESOLVED_FINDINGS = f"""
    SELECT study_id, policy, {_RESOLVED_COLUMNS}
    FROM cxr_findings, (VALUES ('ones', 1), ('zeros', 0)) policies(policy, uncertain)
"""
