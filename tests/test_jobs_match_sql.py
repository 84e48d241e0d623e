"""Test that every job expressible in SQL matches its reference query on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from wardset.cli import JOBS
from wardset.plans import (
    audits_sql,
    cleaning_sql,
    cohort_sql,
    database_sql,
    embeddings_sql,
    evaluation_sql,
    exploration_sql,
    extraction_sql,
    features_sql,
    graph_sql,
    images_sql,
    integrity_sql,
    learning_sql,
    lookahead_sql,
    splits_sql,
    tasks_sql,
)

SQL_BY_JOB = {
    "select_cohort": cohort_sql.PATIENTS,
    "limit_cohort": cohort_sql.PATIENTS_BY_LIMIT,
    "cohort_attrition": cohort_sql.ATTRITION,
    "cohort_size_by_settings": cohort_sql.SIZES_BY_RULES,
    "extract_stays": extraction_sql.STAYS,
    "extract_admissions": extraction_sql.ADMISSIONS,
    "extract_procedures": extraction_sql.PROCEDURES,
    "extract_items": extraction_sql.ITEMS,
    "extract_measurements": extraction_sql.MEASUREMENTS,
    "extract_studies": extraction_sql.STUDIES,
    "extract_findings": extraction_sql.FINDINGS,
    "build_database": database_sql.BUILT_DATABASE,
    "reload_database": database_sql.RELOADED_DATABASE,
    "rebuild_with_settings": database_sql.OLDER_PATIENTS_DATABASE,
    "snapshot_database": database_sql.DATABASE_BEFORE_TEST,
    "ventilation_task": tasks_sql.VENTILATION_LABELS,
    "pneumonia_task": tasks_sql.PNEUMONIA_LABELS,
    "procedure_link_task": tasks_sql.PROCEDURE_LISTS,
    "ventilation_prevalence": tasks_sql.VENTILATION_PREVALENCE,
    "ventilation_by_horizon": tasks_sql.VENTILATION_BY_HORIZON,
    "onset_prevalence_by_procedure": tasks_sql.PREVALENCE_BY_PROCEDURE,
    "progression_all_findings": tasks_sql.PROGRESSION_BY_FINDING,
    "pneumonia_label_variants": tasks_sql.PNEUMONIA_VARIANTS,
    "flag_future_event": lookahead_sql.MEASUREMENTS_BEFORE_VENTILATION,
    "flag_future_self": lookahead_sql.MEASUREMENTS_BEFORE_WARNINGS,
    "join_future_events": lookahead_sql.PROCEDURES_AFTER_STUDIES,
    "split_cutoffs": splits_sql.STUDY_SPLIT_SIZES,
    "split_cutoffs_by_table": splits_sql.TABLE_SPLIT_SIZES,
    "split_database": splits_sql.DATABASE_SPLIT_COUNTS,
    "split_task_tables": splits_sql.TASK_SPLIT_STATS,
    "purged_task_split": splits_sql.PURGED_TASK_ROWS,
    "ventilation_risk_status": audits_sql.VENTILATION_RISK,
    "pneumonia_follow_up_status": audits_sql.PNEUMONIA_FOLLOW_UP,
    "split_patient_overlap": audits_sql.PATIENT_OVERLAP,
    "late_entries_by_split": audits_sql.LATE_ENTRIES,
    "evaluate_ventilation": evaluation_sql.VENTILATION_METRICS,
    "evaluate_pneumonia": evaluation_sql.PNEUMONIA_METRICS,
    "evaluate_procedure_links": evaluation_sql.LINK_METRICS,
    "score_threshold_curve": evaluation_sql.VENTILATION_CURVES,
    "rank_submitted_models": evaluation_sql.MODEL_RANKS,
    "resolve_procedure_links": evaluation_sql.RESOLVED_LINKS,
    "catalog_images": images_sql.IMAGE_CATALOG,
    "attach_embeddings": embeddings_sql.STUDIES_WITH_VECTORS,
    "pool_features": embeddings_sql.POOLED_FEATURES,
    "ventilation_training_set": learning_sql.VENTILATION_TRAINING_SET,
    "pneumonia_training_set": learning_sql.PNEUMONIA_TRAINING_SET,
    "popular_procedures_baseline": learning_sql.POPULARITY_METRICS,
    "normalize_types": cleaning_sql.NORMALIZED_PROCEDURES,
    "coerce_timestamps": cleaning_sql.ADMISSION_TIMES,
    "coerce_numeric": cleaning_sql.PARSED_ENTRIES,
    "numeric_events_by_value": cleaning_sql.MEASUREMENTS_BY_VALUE,
    "numeric_filter_report": cleaning_sql.NUMERIC_FILTER_COUNTS,
    "resolve_uncertain_labels": cleaning_sql.RESOLVED_FINDINGS,
    "scan_sources": exploration_sql.SOURCE_PROFILES,
    "parameterized_query": exploration_sql.HIGH_READINGS,
    "distinct_keys": exploration_sql.MEASUREMENT_KEYS,
    "integrity_report": integrity_sql.ORPHAN_COUNTS,
    "cascade_drop_orphans": integrity_sql.CASCADE_COUNTS,
    "validate_database": integrity_sql.DATABASE_VIOLATIONS,
    "dense_index": graph_sql.NODE_INDICES,
    "remap_keys": graph_sql.INDEXED_MEASUREMENTS,
    "graph_edges": graph_sql.EDGES,
    "scan_images": images_sql.IMAGE_CHECKSUMS,
    "bucket_images": images_sql.STORED_FILES,
    "image_memory_needs": images_sql.MEMORY_REQUIREMENTS,
    "sample_study_subgraphs": graph_sql.STUDY_SUBGRAPHS,
    "sample_recorded_subgraphs": graph_sql.RECORDED_SUBGRAPHS,
    "study_history_features": features_sql.STUDY_HISTORIES,
    "recorded_history_features": features_sql.RECORDED_HISTORIES,
    "compare_model_pairs": evaluation_sql.MODEL_DIFFERENCES,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, hospital):
    """Run the selected comparisons in a thread pool, since one small job leaves most cores idle."""
    data_dirs = {"sample": sample, "hospital": hospital}

    def compare(job: str, data: str) -> None:
        assert_matches_sql(
            JOBS[job](spark, data_dirs[data]), SQL_BY_JOB[job], data_dirs[data]
        )

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(compare, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "hospital"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, job, data):
    comparisons[job, data].result()
