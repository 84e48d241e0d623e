"""Jobs that evaluate predictions from external models, per model and split.

The ``model_predictions`` table has one row per study and model, with a ``TASK_score`` column for
each binary task and ``ranked_items`` for the link task. It is read from the ``predictions``
location or, by default, from the source. The source may be a built database.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    collect_list,
    count_distinct,
    explode,
    map_from_entries,
    map_keys,
    size,
    struct,
    try_divide,
)

from wardset.clinical.build import CachedVectors, DatabaseBuild
from wardset.clinical.database import Database
from wardset.clinical.extract import open_database
from wardset.clinical.settings import DEFAULT_SETTINGS, Settings
from wardset.clinical.tasks import (
    PNEUMONIA,
    PROCEDURE_LINKS,
    VENTILATION,
    BinaryTask,
    LinkTask,
    get_timestamped_studies,
)
from wardset.operators import binary_metrics as metrics
from wardset.operators import jackknife
from wardset.operators.joins import lookup_join, stack_tables
from wardset.operators.ranking_metrics import (
    average_precision,
    hit_positions,
    ranking_metrics,
)
from wardset.operators.splits import temporal_split
from wardset.session import map_concurrently, run_jobs_concurrently
from wardset.sources.tables import scan_table
from wardset.sources.workspace import checkpoint_table, resolve_output_folder

_TASKS = {task.name: task for task in (VENTILATION, PNEUMONIA, PROCEDURE_LINKS)}
_GROUP_KEYS = ("model_name", "split")
_MODEL_PAIR_KEYS = ["split", "model_a", "model_b"]
_ANCHOR_KEYS = ["study_time", "subject_id"]

# Models whose metric values are within this tolerance are ranked as tied.
_TIE_TOLERANCE = 1e-9


def evaluate_ventilation(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    predictions: str | None = None,
) -> DataFrame:
    """Compute ROC AUC, AUPRC, accuracy and F1 for the ventilation predictions."""
    db, predictions_df = _inputs(spark, source, settings, predictions)
    return _compute_metrics(
        _build_evaluation_cases(db, VENTILATION), predictions_df, VENTILATION
    )


def evaluate_pneumonia(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    predictions: str | None = None,
) -> DataFrame:
    """Compute ROC AUC, AUPRC, accuracy and F1 for the pneumonia predictions."""
    db, predictions_df = _inputs(spark, source, settings, predictions)
    return _compute_metrics(
        _build_evaluation_cases(db, PNEUMONIA), predictions_df, PNEUMONIA
    )


def evaluate_procedure_links(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    task: LinkTask = PROCEDURE_LINKS,
    predictions: str | None = None,
) -> DataFrame:
    """Compute precision, recall and mean average precision at k for the ranked procedures."""
    db, predictions_df = _inputs(spark, source, settings, predictions)
    return _compute_metrics(_build_evaluation_cases(db, task), predictions_df, task)


def score_threshold_curve(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    task: BinaryTask = VENTILATION,
    predictions: str | None = None,
) -> DataFrame:
    """Return all ROC and precision-recall curve points, for choosing a decision threshold."""
    db, predictions_df = _inputs(spark, source, settings, predictions)
    labeled_scores = _join_predictions(
        _build_evaluation_cases(db, task), predictions_df, task
    )
    true_positives = F.col("running_positives")
    false_positives = F.col("running_negatives")
    return metrics.score_curve(labeled_scores, "label", "score", _GROUP_KEYS).select(
        *_GROUP_KEYS,
        "threshold",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (true_positives / (true_positives + false_positives)).alias("precision_value"),
        try_divide(true_positives, "total_positives").alias("recall_value"),
        try_divide(false_positives, "total_negatives").alias("false_positive_rate"),
    )


def approx_curve_areas(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    predictions: str | None = None,
) -> DataFrame:
    """Estimate ROC AUC and AUPRC for both binary tasks from histograms, without sorting scores."""
    db, predictions_df = _inputs(spark, source, settings, predictions)
    tasks = (VENTILATION, PNEUMONIA)
    scores_by_task = {
        task.name: _join_predictions(
            _build_evaluation_cases(db, task), predictions_df, task
        )
        for task in tasks
    }
    group_keys = ("task", *_GROUP_KEYS)
    return metrics.approx_curve_areas(
        stack_tables(scores_by_task, "task"), "label", "score", group_keys
    )


def rank_models(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    predictions: str | None = None,
) -> DataFrame:
    """Rank the models by every metric of all three tasks, and count their unscored cases.

    Skipping hard cases inflates a model's metrics, so check ``unscored_count`` alongside ``place``.
    """
    db, predictions_df = _inputs(spark, source, settings, predictions)
    results = map_concurrently(
        spark, lambda name: _metric_rows(db, predictions_df, _TASKS[name]), _TASKS
    )
    partition_by = "PARTITION BY task, split, metric"
    window_frame = f"ORDER BY metric_value RANGE BETWEEN UNBOUNDED PRECEDING AND {_TIE_TOLERANCE}D FOLLOWING"
    better_count = f"count(metric_value) OVER ({partition_by}) - count(metric_value) OVER ({partition_by} {window_frame})"
    return stack_tables(results, "task").selectExpr(
        *("task", "split", "metric", "model_name", "metric_value"),
        f"if(metric_value IS NULL, NULL, int(1 + {better_count})) AS place",
        *("scored_count", "unscored_count"),
    )


def rank_submitted_models(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    predictions: str | None = None,
) -> DataFrame:
    """Save the database with its cached embeddings and rank the models against the saved copy."""
    output_dir = resolve_output_folder(spark, output, "database")
    DatabaseBuild(spark, source, output_dir, settings, CachedVectors()).run()
    return rank_models(spark, output_dir, predictions=predictions or source)


def compare_model_pairs(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    predictions: str | None = None,
) -> DataFrame:
    """Compute the metric difference and its standard error for each pair of models.

    Each pair is evaluated on the studies both models scored, using ROC AUC or, for the link task,
    mean average precision. The standard error is a leave-one-patient-out jackknife estimate. A
    difference of less than two standard errors may be due to chance.
    """
    db, predictions_df = _inputs(spark, source, settings, predictions)
    results = map_concurrently(
        spark,
        lambda name: _compare_model_pairs(db, predictions_df, _TASKS[name]),
        _TASKS,
    )
    return stack_tables(results, "task")


def resolve_procedure_links(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    task: LinkTask = PROCEDURE_LINKS,
    predictions: str | None = None,
) -> DataFrame:
    """List the actual and predicted procedures following each study, with their codes and labels.

    The link task and its index are saved first, and labels are looked up in the saved index. Rows
    whose index has no matching code are retained. ``hit`` marks an actual procedure in the top k.
    """
    db, predictions_df = _inputs(spark, source, settings, predictions)
    links, index = task.save(db, resolve_output_folder(spark, output, task.name))
    counts = links.select(*_ANCHOR_KEYS, explode(task.target).alias("item"))
    counts = counts.groupBy(*_ANCHOR_KEYS, "item").count()
    ground_truth = map_from_entries(collect_list(struct("item", "count"))).alias(
        "truth"
    )
    studies = lookup_join(
        get_timestamped_studies(db),
        counts.groupBy(_ANCHOR_KEYS).agg(ground_truth),
        _ANCHOR_KEYS,
    )
    actual, predicted = (
        coalesce(col, array()) for col in (map_keys("truth"), "ranked_items")
    )
    rankings = predictions_df.select("study_id", "model_name", "ranked_items")
    items = lookup_join(studies, rankings, ["study_id"], "inner")
    items = items.withColumn(
        "item_index", explode(array_compact(array_union(actual, predicted)))
    )
    items = items.selectExpr(
        *("study_id", "model_name", "item_index", "subject_id", "study_time"),
        "int(nullif(array_position(ranked_items, item_index), 0)) AS predicted_rank",
        "coalesce(truth[item_index], 0) AS true_count",
    )
    resolved_items = lookup_join(
        items, index.withColumnRenamed("node_index", "item_index"), ["item_index"]
    )
    return resolved_items.selectExpr(
        *items.columns[:-2],
        *("itemid", "label", "predicted_rank", "true_count"),
        f"(predicted_rank <= {task.top_k} AND true_count > 0) IS TRUE AS hit",
    )


def _inputs(
    spark: SparkSession, source: str, settings: Settings, predictions: str | None
) -> tuple[Database, DataFrame]:
    predictions_df = scan_table(spark, predictions or source, "model_predictions")
    return open_database(spark, source, settings), predictions_df


def _build_evaluation_cases(db: Database, task: BinaryTask | LinkTask) -> DataFrame:
    """Return the ground truth: ``study_id``, ``subject_id``, ``split`` and the target column."""

    def build_labeled_studies() -> DataFrame:
        if isinstance(task, LinkTask):
            return lookup_join(
                get_timestamped_studies(db),
                task.table(db, distinct=True),
                _ANCHOR_KEYS,
                "inner",
            )
        return task.label_studies(db)

    labeled_studies, cutoffs = run_jobs_concurrently(
        db.spark, build_labeled_studies, lambda: db.cutoffs
    )
    cases = temporal_split(labeled_studies, "study_time", cutoffs)
    return cases.select("study_id", "subject_id", "split", task.target)


def _join_predictions(
    cases: DataFrame, predictions_df: DataFrame, task: BinaryTask
) -> DataFrame:
    """Inner-join cases to predictions on ``study_id``, returning one row per case and model."""
    scores = predictions_df.select(
        "study_id", "model_name", F.col(f"{task.name}_score").alias("score")
    )
    joined = lookup_join(cases, scores, ["study_id"], "inner")
    return joined.select(*_GROUP_KEYS, F.col(task.target).alias("label"), "score")


def _compute_metrics(
    cases: DataFrame, predictions_df: DataFrame, task: BinaryTask | LinkTask
) -> DataFrame:
    """Compute the task's metrics per model and split.

    The scored case count is the first column after the group keys, and the metrics come last.
    """
    if isinstance(task, LinkTask):
        rankings = predictions_df.select("study_id", "model_name", "ranked_items")
        joined = lookup_join(cases, rankings, ["study_id"], "inner")
        return ranking_metrics(
            joined, task.target, "ranked_items", task.top_k, _GROUP_KEYS
        )
    return metrics.binary_metrics(
        _join_predictions(cases, predictions_df, task), "label", "score", _GROUP_KEYS
    )


def _metric_rows(
    db: Database, predictions_df: DataFrame, task: BinaryTask | LinkTask
) -> DataFrame:
    cases = checkpoint_table(_build_evaluation_cases(db, task))
    results = _compute_metrics(cases, predictions_df, task)
    metric_names = [name for name, dtype in results.dtypes if dtype == "double"]
    scored_count = F.col(results.columns[len(_GROUP_KEYS)]).alias("scored_count")
    unpivoted = results.unpivot(
        [*_GROUP_KEYS, scored_count], metric_names, "metric", "metric_value"
    )
    with_totals = unpivoted.join(cases.groupBy("split").count(), "split")
    return with_totals.selectExpr(
        *unpivoted.columns, "count - scored_count AS unscored_count"
    )


def _compare_model_pairs(
    db: Database, predictions_df: DataFrame, task: BinaryTask | LinkTask
) -> DataFrame:
    is_link_task = isinstance(task, LinkTask)
    prediction_col = F.col(
        "ranked_items" if is_link_task else f"{task.name}_score"
    ).alias("guess")
    task_predictions = predictions_df.select("study_id", "model_name", prediction_col)
    task_predictions = task_predictions if is_link_task else task_predictions.dropna()
    other_models = task_predictions.select(
        "study_id", F.col("model_name").alias("rival")
    )
    paired_predictions = (
        task_predictions.join(other_models, "study_id")
        .where("model_name != rival")
        .selectExpr(
            *("study_id", "guess", "model_name < rival AS is_first"),
            *(
                "least(model_name, rival) AS model_a",
                "greatest(model_name, rival) AS model_b",
            ),
        )
    )
    cases = lookup_join(
        _build_evaluation_cases(db, task), paired_predictions, ["study_id"], "inner"
    )
    group_keys = [*_MODEL_PAIR_KEYS, "is_first"]
    if is_link_task:
        hits = hit_positions(F.col(task.target), F.col("guess"), task.top_k)
        avg_precision = average_precision(hits, size(task.target), task.top_k)
        cases = checkpoint_table(
            cases.withColumn("guess", avg_precision).drop(task.target)
        )
        estimates = jackknife.leave_one_out_mean(
            cases, "guess", "subject_id", group_keys
        )
    else:
        cases = checkpoint_table(cases)
        estimates = jackknife.leave_one_out_roc_auc(
            cases, task.target, "guess", "subject_id", group_keys
        )
    study_counts = cases.groupBy(_MODEL_PAIR_KEYS).agg(
        count_distinct("study_id").alias("study_count")
    )
    differences = jackknife.paired_difference(
        estimates, "is_first", "subject_id", _MODEL_PAIR_KEYS
    )
    return study_counts.join(
        differences.withColumnRenamed("clusters", "patient_count"), _MODEL_PAIR_KEYS
    )
