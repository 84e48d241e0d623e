"""DuckDB reference queries used to test the exploration jobs."""

_TIME_COLUMNS = {
    "icustay_detail": None,
    "icustays": "intime",
    "admissions": "admittime",
    "d_items": None,
    "procedureevents": "starttime",
    "chartevents": "charttime",
    "cxr_metadata": None,
    "cxr_findings": None,
}


def _profile_sql(table: str, time_col: str | None) -> str:
    return f"""
        SELECT '{table}' AS table_name,
               (SELECT list(column_name) FROM (DESCRIBE {table})) AS column_names,
               count(*) AS row_count, nullif('{time_col or ""}', '') AS time_column,
               min({time_col or "NULL"})::TIMESTAMP AS first_time,
               max({time_col or "NULL"})::TIMESTAMP AS last_time,
               {f"count(*) - count({time_col})" if time_col else "NULL::BIGINT"} AS null_times
        FROM {table}
    """


SOURCE_PROFILES = " UNION ALL ".join(
    _profile_sql(*entry) for entry in _TIME_COLUMNS.items()
)

HIGH_READINGS = """
    SELECT subject_id, coalesce(caregiver_id, 0) AS caregiver_id, itemid, charttime, valuenum,
           valueuom, coalesce(warning, 0)::BIGINT AS warning
    FROM chartevents
    WHERE valueuom IN ('mmHg', '°C', 'x'' OR ''1''=''1')
      AND charttime >= TIMESTAMP '2152-01-01' AND charttime < TIMESTAMP '2158-01-01'
      AND valuenum >= 37.5 AND NOT isnan(valuenum)
"""

MEASUREMENT_KEYS = """
    SELECT DISTINCT key_name, key_value
    FROM chartevents UNPIVOT (key_value FOR key_name IN (subject_id, hadm_id, stay_id))
"""
