"""DuckDB reference queries used to test the look-ahead jobs."""

from wardset.plans.tasks_sql import IS_VENTILATION, WITH_TASKS, in_study_window_sql


def _flagged_measurements_sql(events_sql: str, flag_column: str) -> str:
    return f"""
        SELECT m.subject_id, itemid, charttime,
               coalesce(moment <= charttime + INTERVAL 24 HOURS, false)::INT AS {flag_column}
        FROM chartevents m
        ASOF LEFT JOIN ({events_sql}) e ON e.subject_id = m.subject_id AND m.charttime < e.moment
        WHERE charttime IS NOT NULL
    """


MEASUREMENTS_BEFORE_VENTILATION = _flagged_measurements_sql(
    f"SELECT subject_id, starttime AS moment FROM procedureevents WHERE {IS_VENTILATION}",
    "ventilation_24h",
)

MEASUREMENTS_BEFORE_WARNINGS = _flagged_measurements_sql(
    "SELECT subject_id, charttime AS moment FROM chartevents WHERE warning = 1",
    "warning_24h",
)

PROCEDURES_AFTER_STUDIES = f"""
    {WITH_TASKS}
    SELECT study_id, orderid, s.subject_id, study_time, itemid, label,
           epoch_us(starttime) - epoch_us(study_time) AS delay_micros
    FROM timed s JOIN procedures e ON {in_study_window_sql("e", "starttime", 24)}
    LEFT JOIN d_items USING (itemid)
"""
