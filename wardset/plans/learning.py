"""Jobs that build training sets and fit baseline models on them.

A learning job saves ``model``, ``predictions`` and ``metrics`` under its output folder. Models are
fitted on the training split only and evaluated on the validation and test splits. Image embeddings
come from the source if it is a built database, and otherwise from its embedding cache.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardset.clinical.build import ComputedVectors, DatabaseBuild, StudyVectorProvider
from wardset.clinical.database import Database
from wardset.clinical.extract import CohortExtract, open_database, with_vectors
from wardset.clinical.settings import DEFAULT_SETTINGS, Settings
from wardset.clinical.tasks import (
    PNEUMONIA,
    PROCEDURE_LINKS,
    VENTILATION,
    BinaryTask,
    LinkTask,
    save_item_index,
    get_timestamped_studies,
)
from wardset.learning.classifier import StudyClassifier
from wardset.learning.recommender import (
    RANKED_ITEMS_COLUMN,
    fit_recommender,
    most_common_items,
    recommend,
)
from wardset.operators.binary_metrics import binary_metrics
from wardset.operators.embeddings import EMBEDDING_COL, EMBEDDING_OK_COL
from wardset.operators.joins import lookup_join
from wardset.operators.ranking_metrics import ranking_metrics
from wardset.operators.splits import purged_split, temporal_split
from wardset.session import map_concurrently
from wardset.sources.saved import save_table
from wardset.sources.workspace import checkpoint_table, resolve_output_folder

log = logging.getLogger(__name__)

_STUDY_COLUMNS = (
    "study_id",
    "subject_id",
    "study_time",
    "split",
    "gender",
    "age",
    "race",
)
_CARE_UNIT = "first_careunit"


def ventilation_training_set(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save each study's label, patient demographics and image embedding, partitioned by split."""
    return _save_training_set(
        open_database(spark, source, settings), VENTILATION, output
    )


def pneumonia_training_set(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save the pneumonia training set, deduplicated to one row per study with findings."""
    return _save_training_set(open_database(spark, source, settings), PNEUMONIA, output)


def learn_ventilation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a classifier for ventilation within 24 hours and score every study with it."""
    return _train_and_predict_labels(
        open_database(spark, source, settings), VENTILATION, output
    )


def learn_pneumonia(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a classifier for pneumonia within seven days and score every study with it."""
    return _train_and_predict_labels(
        open_database(spark, source, settings), PNEUMONIA, output
    )


def popular_procedures_baseline(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    task: LinkTask = PROCEDURE_LINKS,
) -> DataFrame:
    """Evaluate a baseline that always predicts the training split's most common procedures."""
    db = open_database(spark, source, settings)
    df = checkpoint_table(
        temporal_split(task.table(db, distinct=True), "study_time", db.cutoffs)
    )
    top_items = most_common_items(
        df.where(col("split") == "train"), task.target, task.top_k
    )
    metrics = _compute_link_metrics(df.withColumn(RANKED_ITEMS_COLUMN, top_items), task)
    return metrics.select(
        "split", top_items.alias(RANKED_ITEMS_COLUMN), *metrics.columns[1:]
    )


def learn_procedure_links(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    task: LinkTask = PROCEDURE_LINKS,
) -> DataFrame:
    """Fit a recommender for post-X-ray procedures by care unit and rank them for every X-ray."""
    folder = resolve_output_folder(spark, output, f"{task.name}-model")
    db = open_database(spark, source, settings)
    items = save_item_index(db, folder)
    examples = checkpoint_table(_build_link_examples(db, task, items))
    ranked = recommend(
        examples, _fit_recommender(db, task, examples, items, folder), _CARE_UNIT
    )
    predictions = save_table(ranked, f"{folder}/predictions", "predictions")
    _report_metrics(_compute_link_metrics(_filter_held_out(predictions), task), folder)
    return predictions.select("study_time", "subject_id", "split", RANKED_ITEMS_COLUMN)


def train_models(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train models for all three tasks on a built database and score every timestamped study.

    The database is the only input. Each task writes an output subfolder containing its
    ``training_set``, partitioned by split, and its ``model``; the link task also writes its
    ``item_index``. The ``predictions`` are generated from the saved models.
    """
    folder = resolve_output_folder(spark, output, "models")
    db = Database.load(spark, source)
    studies = temporal_split(get_timestamped_studies(db), "study_time", db.cutoffs)
    demographics = db["patients"].select("subject_id", "age", "gender")
    df = lookup_join(
        lookup_join(studies, demographics, ["subject_id"]),
        _get_care_units(db),
        ["subject_id"],
    )

    def train_task(
        task: BinaryTask | LinkTask,
    ) -> tuple[DataFrame, StudyClassifier | DataFrame]:
        task_folder = f"{folder}/{task.name}"
        if isinstance(task, BinaryTask):
            examples = _save_training_set(db, task, f"{task_folder}/training_set")
            return examples, _fit_classifier(examples, task, task_folder)
        items = save_item_index(db, task_folder)
        examples = _build_link_examples(db, task, items)
        examples = save_table(
            examples, f"{task_folder}/training_set", task.name, partition_by=["split"]
        )
        return examples, _fit_recommender(db, task, examples, items, task_folder)

    binary_tasks = (VENTILATION, PNEUMONIA)
    task_results = map_concurrently(spark, train_task, (*binary_tasks, PROCEDURE_LINKS))
    df = recommend(df, task_results[PROCEDURE_LINKS][1], _CARE_UNIT)
    for task in binary_tasks:
        df = df.join(
            task_results[task][0].select("study_id", task.target), "study_id", "left"
        )
    df = with_vectors(db, df)
    for task in binary_tasks:
        df = (
            task_results[task][1]
            .score(df)
            .withColumnRenamed("score", f"{task.name}_score")
        )
    predictions = df.select(
        *studies.columns,
        EMBEDDING_COL,
        EMBEDDING_OK_COL,
        *(task.target for task in binary_tasks),
        *(f"{task.name}_score" for task in binary_tasks),
        RANKED_ITEMS_COLUMN,
    )
    return save_table(predictions, f"{folder}/predictions", "predictions")


def train_from_database(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    vectors: StudyVectorProvider | None = ComputedVectors(),
) -> DataFrame:
    """Train all models, first building the database and image embeddings if the source is raw."""
    folder = resolve_output_folder(spark, output, "models")
    if isinstance(open_database(spark, source, settings), CohortExtract):
        DatabaseBuild(spark, source, f"{folder}/database", settings, vectors).run()
        source = f"{folder}/database"
    return train_models(spark, source, folder)


def _get_care_units(db: Database) -> DataFrame:
    return db["icustays"].groupBy("subject_id").agg(F.min(_CARE_UNIT).alias(_CARE_UNIT))


def _build_link_examples(db: Database, task: LinkTask, items: DataFrame) -> DataFrame:
    """Build link prediction examples, each with its distinct procedures, care unit and split."""
    links = task.link(
        get_timestamped_studies(db), db["procedureevents"], items, distinct=True
    )
    return temporal_split(
        lookup_join(links, _get_care_units(db), ["subject_id"]),
        "study_time",
        db.cutoffs,
    )


def _fit_recommender(
    db: Database, task: LinkTask, examples: DataFrame, items: DataFrame, folder: str
) -> DataFrame:
    # Purging prevents procedures in the validation period from leaking into the model.
    purged = purged_split(examples, "study_time", db.cutoffs, task.horizon)
    train = purged.where(col("split") == "train")
    model = fit_recommender(
        train, _CARE_UNIT, task.target, items.select("node_index"), task.top_k
    )
    return save_table(model, f"{folder}/model", "model")


def _fit_classifier(
    examples: DataFrame, task: BinaryTask, folder: str
) -> StudyClassifier:
    """Fit a classifier on the training split, save it and return the reloaded model."""
    spark = examples.sparkSession
    train = examples.where(col("split") == "train")
    StudyClassifier.fit(train, task.target).save(spark, f"{folder}/model")
    return StudyClassifier.load(spark, f"{folder}/model")


def _get_labelled_studies(db: Database, task: BinaryTask) -> DataFrame:
    """Return one row per study in the task, with its split, patient demographics and label."""
    labels = temporal_split(task.label_studies(db).distinct(), "study_time", db.cutoffs)
    with_demographics = lookup_join(labels, db["patients"], ["subject_id"], "inner")
    return with_demographics.select(*_STUDY_COLUMNS, task.target)


def _save_training_set(db: Database, task: BinaryTask, output: str | None) -> DataFrame:
    examples = with_vectors(db, _get_labelled_studies(db, task))
    examples = examples.select(
        *_STUDY_COLUMNS, EMBEDDING_COL, EMBEDDING_OK_COL, task.target
    )
    return save_table(
        examples, output, f"{task.name}-training-set", partition_by=["split"]
    )


def _train_and_predict_labels(
    db: Database, task: BinaryTask, output: str | None
) -> DataFrame:
    folder = resolve_output_folder(db.spark, output, f"{task.name}-model")
    examples = checkpoint_table(with_vectors(db, _get_labelled_studies(db, task)))
    scored = _fit_classifier(examples, task, folder).score(examples)
    scored = scored.select("study_id", "split", EMBEDDING_OK_COL, task.target, "score")
    predictions = save_table(scored, f"{folder}/predictions", "predictions")
    _report_metrics(
        binary_metrics(_filter_held_out(predictions), task.target, "score", ["split"]),
        folder,
    )
    return predictions


def _compute_link_metrics(predictions: DataFrame, task: LinkTask) -> DataFrame:
    return ranking_metrics(
        predictions, task.target, RANKED_ITEMS_COLUMN, task.top_k, ["split"]
    )


def _filter_held_out(predictions: DataFrame) -> DataFrame:
    return predictions.where(col("split") != "train")


def _report_metrics(metrics: DataFrame, folder: str) -> None:
    """Save and log the metrics, which have one row for each held-out split."""
    for row in save_table(metrics, f"{folder}/metrics", "metrics").collect():
        log.info("Held-out metrics: %s", row.asDict())
