"""DuckDB reference queries used to test the training sets and the popularity baseline."""

from wardset.plans.embeddings_sql import VECTOR_COLUMNS
from wardset.plans.evaluation_sql import ranking_metrics
from wardset.plans.splits_sql import STUDY_SPLIT, WITH_CUTOFFS


def _training_set_sql(task_table: str, target_col: str) -> str:
    return f"""
        {WITH_CUTOFFS}
        SELECT study_id, subject_id, study_time, {STUDY_SPLIT}, gender, age, race,
               {VECTOR_COLUMNS}, target AS {target_col}
        FROM (SELECT DISTINCT * FROM {task_table})
        JOIN patients USING (subject_id)
        LEFT JOIN embedding_cache USING (study_id)
        CROSS JOIN cutoffs
    """


VENTILATION_TRAINING_SET = _training_set_sql("ventilation", "ventilation_24h")

PNEUMONIA_TRAINING_SET = _training_set_sql("progression", "pneumonia_next_7d")

POPULARITY_METRICS = f"""
    {WITH_CUTOFFS},
    cases AS (SELECT itemid, {STUDY_SPLIT} FROM links, cutoffs),
    counts AS (
        SELECT item, count(*) AS uses
        FROM (SELECT unnest(list_distinct(itemid)) AS item FROM cases WHERE split = 'train')
        GROUP BY item
    ),
    guess AS (
        SELECT coalesce(list(item ORDER BY uses DESC, item)[:12], []) AS ranked_items FROM counts
    )
    {ranking_metrics("FROM cases, guess", by="split, ranked_items")}
"""
