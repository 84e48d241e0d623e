"""DuckDB reference queries used to test the splitting jobs."""

from wardset.plans.tasks_sql import WITH_TASKS


def cutoffs_sql(table: str, time_column: str) -> str:
    """Build a query for a table's validation and test cutoffs, using a full sort."""
    return f"""
        SELECT times[floor(len(times) * 0.7::DOUBLE)::BIGINT + 1] AS val_timestamp,
               times[floor(len(times) * 0.85::DOUBLE)::BIGINT + 1] AS test_timestamp
        FROM (SELECT list({time_column} ORDER BY {time_column}) AS times FROM {table} WHERE {time_column} IS NOT NULL)
    """


def split_case_sql(time_expr: str) -> str:
    """Build a CASE expression mapping a timestamp to its split. Requires ``cutoffs`` in scope."""
    return f"""
        CASE WHEN {time_expr} < val_timestamp THEN 'train' WHEN {time_expr} < test_timestamp THEN 'val'
             WHEN {time_expr} IS NOT NULL THEN 'test' ELSE 'none' END
    """


def _split_sizes_sql(table: str, time_column: str) -> str:
    return f"""
        SELECT val_timestamp, test_timestamp,
               count(*) FILTER ({split_case_sql(time_column)} = 'train') AS train_count,
               count(*) FILTER ({split_case_sql(time_column)} = 'val') AS val_count,
               count(*) FILTER ({split_case_sql(time_column)} = 'test') AS test_count
        FROM {table}, ({cutoffs_sql(table, time_column)})
        GROUP BY ALL
    """


WITH_CUTOFFS = f"{WITH_TASKS}, cutoffs AS ({cutoffs_sql('studies', 'study_time')})"
STUDY_SPLIT = f"{split_case_sql('study_time')} AS split"

STUDY_SPLIT_SIZES = WITH_TASKS + _split_sizes_sql("studies", "study_time")

TABLE_SPLIT_SIZES = f"""
    SELECT 'icustays' AS table_name, * FROM ({_split_sizes_sql("icustays", "intime")})
    UNION ALL SELECT 'procedureevents', * FROM ({_split_sizes_sql("procedureevents", "starttime")})
    UNION ALL SELECT 'chartevents', * FROM ({_split_sizes_sql("chartevents", "charttime")})
"""

DATABASE_SPLIT_COUNTS = f"""
    {WITH_CUTOFFS},
    events(table_name, subject_id, moment) AS (
        SELECT 'icustays', subject_id, intime FROM stays
        UNION ALL SELECT 'procedureevents', subject_id, starttime FROM procedures
        UNION ALL SELECT 'chartevents', subject_id, charttime FROM measurements
        UNION ALL SELECT 'studies', subject_id, study_time FROM studies
    )
    SELECT table_name, split, count(subject_id) AS row_count,
           count(DISTINCT subject_id) AS patient_count
    FROM (VALUES ('icustays'), ('procedureevents'), ('chartevents'), ('studies')) a(table_name)
    CROSS JOIN (VALUES ('train'), ('val'), ('test'), ('none')) b(split)
    LEFT JOIN (SELECT *, {split_case_sql("moment")} AS split FROM events, cutoffs)
        USING (table_name, split)
    GROUP BY ALL
"""

_WITH_TASK_ROWS = f"""
    {WITH_CUTOFFS},
    unsplit(task, study_time, subject_id, target, hours) AS (
        SELECT 'ventilation', study_time, subject_id, target, 24 FROM ventilation
        UNION ALL SELECT 'pneumonia', study_time, subject_id, target, 168 FROM progression
        UNION ALL SELECT 'procedure_link', study_time, subject_id, len(itemid)::INT, 24 FROM links
    ),
    task_rows AS (SELECT *, {STUDY_SPLIT} FROM unsplit, cutoffs)
"""

TASK_SPLIT_STATS = f"""
    {_WITH_TASK_ROWS}
    SELECT task, split, count(subject_id) AS row_count, count(DISTINCT subject_id) AS patient_count,
           coalesce(sum(target), 0)::BIGINT AS target_count,
           min(study_time) AS first_time, max(study_time) AS last_time
    FROM (VALUES ('ventilation'), ('pneumonia'), ('procedure_link')) a(task)
    CROSS JOIN (VALUES ('train'), ('val'), ('test')) b(split)
    LEFT JOIN task_rows USING (task, split)
    GROUP BY ALL
"""

PURGED_TASK_ROWS = f"""
    {_WITH_TASK_ROWS}
    SELECT task, split, study_time, subject_id, target
    FROM task_rows
    WHERE task <> 'procedure_link' AND split = {split_case_sql("study_time + to_hours(hours)")}
"""
