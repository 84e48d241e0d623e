"""DuckDB reference queries used to test the evaluation jobs."""

from wardset.plans.splits_sql import STUDY_SPLIT, WITH_CUTOFFS


def _curve_cte(label_table: str, score_col: str) -> str:
    return f"""
        {WITH_CUTOFFS},
        pairs AS (
            SELECT model_name, {STUDY_SPLIT}, target, {score_col} AS score
            FROM {label_table} JOIN model_predictions USING (study_id), cutoffs
            WHERE NOT isnan({score_col})
        ),
        curve AS (
            SELECT DISTINCT model_name, split, score AS threshold,
                   (sum(target) OVER downwards)::BIGINT AS true_positives,
                   (sum(1 - target) OVER downwards)::BIGINT AS false_positives,
                   avg(target) OVER downwards AS precision_value,
                   true_positives / nullif(sum(target) OVER whole, 0) AS recall_value,
                   false_positives / nullif(sum(1 - target) OVER whole, 0) AS false_positive_rate
            FROM pairs
            WINDOW whole AS (PARTITION BY model_name, split),
                   downwards AS (PARTITION BY model_name, split ORDER BY score DESC)
        )
    """


def _binary_metrics_sql(label_table: str, score_col: str) -> str:
    """Build the binary metrics query. ROC AUC uses the rank-sum formula rather than the curve."""
    return f"""
        {_curve_cte(label_table, score_col)},
        strips AS (
            SELECT model_name, split, (recall_value - lag(recall_value, 1, 0) OVER w)
                   * (precision_value + lag(precision_value, 1, 1) OVER w) / 2 AS area
            FROM curve WINDOW w AS (PARTITION BY model_name, split ORDER BY threshold DESC)
        ),
        ranked AS (
            SELECT *, (score > 0.5)::INT AS alarm, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
            FROM pairs WINDOW w AS (PARTITION BY model_name, split ORDER BY score)
        )
        SELECT model_name, split, count(*) AS row_count, sum(target)::BIGINT AS positive_count,
               (sum(target * mid_rank) - positive_count * (positive_count + 1) / 2)
                   / nullif(positive_count * (row_count - positive_count), 0) AS roc_auc,
               any_value(area) AS auprc,
               avg((alarm = target)::INT) AS accuracy,
               2 * sum(alarm * target) / nullif(sum(alarm) + sum(target), 0) AS f1
        FROM ranked
        JOIN (SELECT model_name, split, sum(area) AS area FROM strips GROUP BY ALL)
            USING (model_name, split)
        GROUP BY model_name, split
    """


def ranking_metrics(cases_sql: str, by: str) -> str:
    """Build the query for ranking metrics at k=12.

    ``cases_sql`` must return the list columns ``itemid`` and ``ranked_items``.
    """
    return f"""
        SELECT {by}, count(*) AS case_count, avg(len(hits) / 12) AS precision_at_12,
               avg(len(hits) / list_unique(itemid)) AS recall_at_12,
               avg(coalesce(list_sum(list_transform(hits, lambda place, n: n / place)), 0)
                   / least(12, list_unique(itemid))) AS map_at_12
        FROM (
            SELECT *, list_filter(range(1, 13), lambda place:
                list_contains(itemid, ranked_items[place])
                AND list_position(ranked_items, ranked_items[place]) = place) AS hits
            FROM ({cases_sql})
        )
        GROUP BY {by}
    """


VENTILATION_METRICS = _binary_metrics_sql("ventilation", "ventilation_score")

PNEUMONIA_METRICS = _binary_metrics_sql("progression", "pneumonia_score")

VENTILATION_CURVES = f"{_curve_cte('ventilation', 'ventilation_score')} FROM curve"

LINK_METRICS = WITH_CUTOFFS + ranking_metrics(
    f"""
    SELECT model_name, {STUDY_SPLIT}, itemid, ranked_items
    FROM timed JOIN links USING (study_time, subject_id) JOIN model_predictions USING (study_id),
         cutoffs
    """,
    by="model_name, split",
)


def _metric_rows_sql(
    task_name: str,
    metrics_sql: str,
    count_col: str,
    metric_names: list[str],
    cases_source: str,
) -> str:
    return f"""
        SELECT '{task_name}' AS task, split, unnest({metric_names}) AS metric, model_name,
               unnest([{", ".join(metric_names)}]) AS metric_value,
               {count_col} AS scored_count, total - {count_col} AS unscored_count
        FROM ({metrics_sql}) JOIN (
            {WITH_CUTOFFS}
            SELECT {STUDY_SPLIT}, count(*) AS total FROM {cases_source}, cutoffs GROUP BY ALL
        ) USING (split)
    """


_BINARY_METRIC_NAMES = ["roc_auc", "auprc", "accuracy", "f1"]
_RANKING_METRIC_NAMES = ["precision_at_12", "recall_at_12", "map_at_12"]
_LINK_CASES = "timed JOIN links USING (study_time, subject_id)"

MODEL_RANKS = f"""
    WITH results AS (
        {_metric_rows_sql("ventilation", VENTILATION_METRICS, "row_count", _BINARY_METRIC_NAMES, "ventilation")}
        UNION ALL
        {_metric_rows_sql("pneumonia", PNEUMONIA_METRICS, "row_count", _BINARY_METRIC_NAMES, "progression")}
        UNION ALL
        {_metric_rows_sql("procedure_link", LINK_METRICS, "case_count", _RANKING_METRIC_NAMES, _LINK_CASES)}
    )
    SELECT task, split, metric, model_name, metric_value,
        if(metric_value IS NULL, NULL, (
            SELECT 1 + count(*) FROM results o
            WHERE o.task = r.task AND o.split = r.split AND o.metric = r.metric
              AND o.metric_value - r.metric_value > 1e-9
        ))::INT AS place,
        scored_count, unscored_count
    FROM results r
"""

RESOLVED_LINKS = f"""
    {WITH_CUTOFFS},
    mentions AS (
        SELECT study_id, model_name, unnest(ranked_items) AS item_index,
               generate_subscripts(ranked_items, 1) AS place
        FROM model_predictions
        UNION ALL
        SELECT study_id, model_name, unnest(itemid), NULL
        FROM timed JOIN links USING (study_time, subject_id) JOIN model_predictions USING (study_id)
    ),
    codes AS (SELECT *, row_number() OVER (ORDER BY itemid) - 1 AS item_index FROM d_items)
    SELECT *, coalesce(predicted_rank <= 12 AND true_count > 0, false) AS hit
    FROM (
        SELECT study_id, model_name, item_index, subject_id, study_time, itemid, label,
               min(place)::INT AS predicted_rank, count(*) - count(place) AS true_count
        FROM mentions JOIN timed USING (study_id) LEFT JOIN codes USING (item_index)
        WHERE item_index IS NOT NULL
        GROUP BY ALL
    )
"""

_RUN_KEYS = "split, model_a, model_b, left_out, model_name"

_RANK_SUM_AUC = f"""
    SELECT {_RUN_KEYS}, (sum(target * mid_rank) - sum(target) * (sum(target) + 1) / 2)
                   / nullif(sum(target) * sum(1 - target), 0) AS metric
    FROM (
        SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
        FROM runs WINDOW w AS (PARTITION BY {_RUN_KEYS} ORDER BY score)
    )
    GROUP BY ALL
"""

_MEAN_AVERAGE_PRECISION = (
    f"SELECT *, map_at_12 AS metric FROM ({ranking_metrics('FROM runs', _RUN_KEYS)})"
)


def _jackknife_comparisons_sql(
    task_name: str, cases_source: str, predictions_sql: str, metrics_sql: str
) -> str:
    """Build the pairwise model comparison query with jackknife standard errors.

    Each metric is computed on the full sample, then recomputed with each patient left out.
    """
    return f"""(
        WITH entries AS ({predictions_sql}),
        kept AS (
            SELECT c.*, e.* EXCLUDE (study_id), {STUDY_SPLIT},
                   least(e.model_name, rival.model_name) AS model_a,
                   greatest(e.model_name, rival.model_name) AS model_b
            FROM (FROM {cases_source}) c, entries e, entries rival, cutoffs
            WHERE c.study_id = e.study_id AND c.study_id = rival.study_id
              AND e.model_name <> rival.model_name
        ),
        runs AS (
            FROM kept JOIN (
                SELECT DISTINCT split, model_a, model_b, unnest([subject_id, NULL]) AS left_out
                FROM kept
            ) USING (split, model_a, model_b)
            WHERE subject_id IS DISTINCT FROM left_out
        ),
        differences AS (
            SELECT split, model_a, model_b, left_out IS NULL AS is_whole,
                   max(metric) FILTER (model_name = model_a) AS a,
                   max(metric) FILTER (model_name = model_b) AS b
            FROM ({metrics_sql}) GROUP BY split, model_a, model_b, left_out
        )
        SELECT '{task_name}' AS task, split, model_a, model_b, study_count, patient_count,
               max(a) FILTER (is_whole) AS value_a, max(b) FILTER (is_whole) AS value_b,
               max(a - b) FILTER (is_whole) AS difference,
               CASE WHEN count(a - b) FILTER (NOT is_whole) = patient_count
                    THEN sqrt((patient_count - 1) * var_pop(a - b) FILTER (NOT is_whole))
               END AS standard_error
        FROM differences JOIN (
            SELECT split, model_a, model_b, count(DISTINCT study_id) AS study_count,
                   count(DISTINCT subject_id) AS patient_count
            FROM kept GROUP BY ALL
        ) USING (split, model_a, model_b)
        GROUP BY split, model_a, model_b, study_count, patient_count
    )"""


def _scores_sql(task_name: str) -> str:
    return f"SELECT *, {task_name}_score AS score FROM model_predictions WHERE NOT isnan(score)"


MODEL_DIFFERENCES = f"""
    {WITH_CUTOFFS}
    {_jackknife_comparisons_sql("ventilation", "ventilation", _scores_sql("ventilation"), _RANK_SUM_AUC)}
    UNION ALL {_jackknife_comparisons_sql("pneumonia", "progression", _scores_sql("pneumonia"), _RANK_SUM_AUC)}
    UNION ALL
    {_jackknife_comparisons_sql("procedure_link", _LINK_CASES, "FROM model_predictions", _MEAN_AVERAGE_PRECISION)}
"""
