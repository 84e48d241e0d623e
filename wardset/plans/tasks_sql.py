"""DuckDB reference queries used to test the labelling jobs.

The queries compare every study-event pair, whereas the jobs use time buckets.
"""

from wardset.plans.extraction_sql import WITH_TABLES

IS_VENTILATION = """
    itemid IN (SELECT itemid FROM d_items
               WHERE label IN ('Invasive Ventilation', 'Mechanical Ventilation'))
"""


def in_study_window_sql(event_alias: str, time_column: str, hours: object) -> str:
    """Build a predicate matching ``event_alias`` rows in the look-ahead window of study ``s``."""
    return f"""
        {event_alias}.subject_id = s.subject_id AND {event_alias}.{time_column} > s.study_time
        AND {event_alias}.{time_column} <= s.study_time + to_hours({hours})
    """


WITH_TASKS = f"""
    {WITH_TABLES},
    timed AS (SELECT study_id, subject_id, study_time FROM studies WHERE study_time IS NOT NULL),
    onsets AS (FROM procedures WHERE {IS_VENTILATION}),
    ventilation AS (
        SELECT *, EXISTS (FROM onsets e WHERE {in_study_window_sql("e", "starttime", 24)})::INT AS target
        FROM timed s
    ),
    readings AS (
        SELECT timed.*, findings.* EXCLUDE (subject_id, study_id)
        FROM timed JOIN findings USING (study_id)
    ),
    progression AS (
        SELECT study_id, subject_id, study_time, EXISTS (
            FROM readings e WHERE e.pneumonia IN (1, -1) AND {in_study_window_sql("e", "study_time", 168)}
        )::INT AS target
        FROM readings s
    ),
    links AS (
        SELECT s.study_time, s.subject_id, list(node ORDER BY node) AS itemid
        FROM timed s
        JOIN procedures e ON {in_study_window_sql("e", "starttime", 24)}
        JOIN (SELECT itemid AS code, row_number() OVER (ORDER BY itemid) - 1 AS node FROM d_items)
            ON code = e.itemid
        GROUP BY ALL
    )
"""

VENTILATION_LABELS = f"""
    {WITH_TASKS} SELECT study_time, subject_id, target AS ventilation_24h FROM ventilation
"""

PNEUMONIA_LABELS = f"""
    {WITH_TASKS} SELECT study_time, subject_id, target AS pneumonia_next_7d FROM progression
"""

PROCEDURE_LISTS = f"{WITH_TASKS} FROM links"

_PREVALENCE_PERCENT = (
    "100::DOUBLE * positive_samples / nullif(total_samples, 0) AS prevalence_percent"
)

VENTILATION_PREVALENCE = f"""
    {WITH_TASKS}
    SELECT count(*) AS total_samples, count(*) FILTER (target = 1) AS positive_samples, {_PREVALENCE_PERCENT}
    FROM ventilation
"""

VENTILATION_BY_HORIZON = f"""
    {WITH_TASKS}
    SELECT study_id, horizon_hours, subject_id, study_time,
           EXISTS (FROM onsets e WHERE {in_study_window_sql("e", "starttime", "horizon_hours")})::INT
               AS ventilation
    FROM timed s, (VALUES (6), (12), (24), (48), (168)) horizons(horizon_hours)
"""

PREVALENCE_BY_PROCEDURE = f"""
    {WITH_TASKS}
    SELECT *, {_PREVALENCE_PERCENT}
    FROM (
        SELECT label, (SELECT count(*) FROM timed) AS total_samples,
               count(DISTINCT study_id) AS positive_samples
        FROM procedures e JOIN d_items USING (itemid)
        LEFT JOIN timed s ON {in_study_window_sql("e", "starttime", 24)}
        WHERE label IS NOT NULL
        GROUP BY label
    )
"""

PROGRESSION_BY_FINDING = f"""
    {WITH_TASKS},
    present AS (
        SELECT study_id, finding, subject_id, study_time,
               coalesce(bool_or(code IN (1, -1)), false)::INT AS present_now
        FROM readings UNPIVOT INCLUDE NULLS (
            code FOR finding IN (COLUMNS(* EXCLUDE (study_id, subject_id, study_time))))
        GROUP BY ALL
    )
    SELECT *, EXISTS (
        FROM present e
        WHERE e.finding = s.finding AND e.present_now = 1 AND {in_study_window_sql("e", "study_time", 168)}
    )::INT AS present_next_7d
    FROM present s
"""

PNEUMONIA_VARIANTS = f"""
    {WITH_TASKS},
    variants AS (
        FROM (VALUES (1), (4), (7)) a(horizon_days), (VALUES ('ones'), ('zeros')) b(policy)
    ),
    relabelled AS (
        SELECT horizon_days, policy, target, EXISTS (
            FROM readings e
            WHERE (e.pneumonia = 1 OR e.pneumonia = -1 AND policy = 'ones')
              AND {in_study_window_sql("e", "study_time", "24 * horizon_days")}
        )::INT AS variant
        FROM progression s, variants
    )
    SELECT horizon_days, policy, count(variant) AS total_samples,
           count(*) FILTER (variant = 1) AS positive_samples,
           count(*) FILTER (variant <> target) AS changed_samples, {_PREVALENCE_PERCENT}
    FROM variants LEFT JOIN relabelled USING (horizon_days, policy)
    GROUP BY horizon_days, policy
"""
