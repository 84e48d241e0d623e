"""DuckDB reference queries used to verify the audit jobs in tests."""

from wardset.plans.extraction_sql import IS_COHORT_EVENT, IS_NUMERIC_VALUE
from wardset.plans.splits_sql import STUDY_SPLIT, WITH_CUTOFFS, split_case_sql
from wardset.plans.tasks_sql import WITH_TASKS, in_study_window_sql

VENTILATION_RISK = f"""
    {WITH_TASKS},
    stay_times AS (
        SELECT e.subject_id, coalesce(intime, min(icu_intime)) AS entered,
               coalesce(outtime, max(icu_outtime)) AS departed
        FROM icustays e JOIN icustay_detail USING (stay_id)
        WHERE stay_id IN (SELECT stay_id FROM stays)
        GROUP BY e.subject_id, stay_id, intime, outtime
    ),
    unfinished AS (
        SELECT study_id, starttime <= study_time AS has_begun
        FROM timed JOIN procedureevents USING (subject_id) JOIN stay_times USING (subject_id)
        WHERE orderid IN (SELECT orderid FROM onsets) AND study_time < coalesce(endtime, departed)
    )
    SELECT study_id, subject_id, study_time,
        CASE WHEN study_id IN (SELECT study_id FROM unfinished WHERE has_begun) THEN 'ventilated'
        WHEN NOT EXISTS (
            FROM stay_times e WHERE e.subject_id = s.subject_id
            AND entered <= study_time + INTERVAL 24 HOURS AND study_time < departed
        ) THEN 'outside_stay'
        WHEN study_id IN (SELECT study_id FROM unfinished WHERE has_begun IS NULL) THEN 'unknown'
        ELSE 'at_risk' END AS status,
        target AS ventilation_24h
    FROM ventilation s
"""

PNEUMONIA_FOLLOW_UP = f"""
    {WITH_TASKS}
    SELECT DISTINCT study_id, subject_id, study_time,
        CASE WHEN target = 0 THEN if(
            EXISTS (FROM readings e WHERE {in_study_window_sql("e", "study_time", 168)}),
            'ruled_out', 'unobserved')
        WHEN study_id IN (SELECT study_id FROM readings WHERE pneumonia IN (1, -1))
        THEN 'persisting' ELSE 'new' END AS status,
        target AS pneumonia_next_7d
    FROM progression s
"""

PATIENT_OVERLAP = f"""
    {WITH_CUTOFFS}
    SELECT 'train' IN splits AS in_train, 'val' IN splits AS in_val, 'test' IN splits AS in_test,
           count(*) AS patient_count, sum(len(splits))::BIGINT AS study_count
    FROM (
        SELECT list(split) AS splits FROM (SELECT subject_id, {STUDY_SPLIT} FROM timed, cutoffs)
        GROUP BY subject_id
    )
    GROUP BY ALL
"""

LATE_ENTRIES = f"""
    {WITH_CUTOFFS},
    entries(table_name, subject_id, moment, storetime) AS (
        SELECT 'procedureevents', subject_id, starttime, storetime
        FROM procedureevents t WHERE {IS_COHORT_EVENT}
        UNION ALL
        SELECT 'chartevents', subject_id, charttime, storetime
        FROM chartevents t WHERE {IS_COHORT_EVENT} AND {IS_NUMERIC_VALUE}
    )
    SELECT table_name, {split_case_sql("moment")} AS event_split,
           {split_case_sql("greatest(moment, storetime)")} AS known_split,
           count(*) AS row_count, count(DISTINCT subject_id) AS patient_count,
           max(epoch(date_trunc('second', storetime) - date_trunc('second', moment)))::BIGINT
               AS max_delay_seconds
    FROM entries, cutoffs
    WHERE moment IS NOT NULL
    GROUP BY ALL
"""
