"""DuckDB reference queries for history features, joining each study to all its patient's events."""

from wardset.plans.extraction_sql import KNOWN_EVENTS
from wardset.plans.splits_sql import STUDY_SPLIT, WITH_CUTOFFS

_RECENT_FILTER = "FILTER (moment > study_time - INTERVAL 24 HOURS)"


def _histories_sql(available_at_col: str) -> str:
    return f"""
    {WITH_CUTOFFS}, {KNOWN_EVENTS},
    happenings(source_table, subject_id, itemid, moment, known_time, number) AS (
        SELECT 'chartevents', subject_id, itemid, charttime, known_time, valuenum
        FROM known_measurements
        UNION ALL
        SELECT 'procedureevents', subject_id, itemid, starttime, known_time, NULL
        FROM known_procedures
    )
    SELECT study_id, source_table, itemid, subject_id, study_time, {STUDY_SPLIT},
           count(*) AS event_count, max(moment) AS last_time,
           first(number ORDER BY moment DESC, number DESC) AS last_value,
           count(*) {_RECENT_FILTER} AS count_24h, min(number) {_RECENT_FILTER} AS min_24h,
           max(number) {_RECENT_FILTER} AS max_24h, avg(number) {_RECENT_FILTER} AS mean_24h
    FROM timed JOIN happenings USING (subject_id), cutoffs
    WHERE {available_at_col} <= study_time
    GROUP BY ALL
    """


STUDY_HISTORIES = _histories_sql("moment")
RECORDED_HISTORIES = _histories_sql("known_time")
