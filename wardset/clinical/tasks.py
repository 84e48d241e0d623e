"""Prediction tasks that label the X-ray studies in a database based on future events.

Each task accepts either a ``CohortExtract`` of the raw tables or a saved ``Database``.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wardset.clinical.database import Database
from wardset.clinical.schema import VENTILATION_LABELS
from wardset.operators.annotations import TableKeys, annotate_table
from wardset.operators.joins import lookup_join
from wardset.operators.labels import (
    UncertainPolicy,
    align_labels,
    collect_distinct_targets,
    collect_targets,
    filter_by_code_label,
    is_positive,
)
from wardset.operators.ranking import dense_index, remap_keys
from wardset.operators.temporal import (
    Timeline,
    filter_valid_anchors,
    flag_future_event,
    flag_future_self,
    future_event_kinds,
    join_future_events,
)
from wardset.session import run_jobs_concurrently
from wardset.sources.saved import save_table
from wardset.sources.workspace import checkpoint_if_large

STUDY_TO_PROCEDURE = Timeline(
    entity="subject_id", anchor_time="study_time", event_time="starttime"
)


def get_timestamped_studies(db: Database) -> DataFrame:
    """Return the anchor rows for all tasks: the ID, patient and time of each timestamped study."""
    studies = db["studies"].select("study_id", "subject_id", "study_time")
    return filter_valid_anchors(studies, "study_time", "subject_id")


def build_item_index(db: Database) -> DataFrame:
    """Map each item code to a node index, checkpointing unless the result is known to be small."""
    return checkpoint_if_large(dense_index(db["d_items"], "itemid"))


def save_item_index(db: Database, folder: str) -> DataFrame:
    """Save the item code and label of each node index next to the table or model in ``folder``."""
    item_index = build_item_index(db).select("node_index", "itemid")
    label = (
        F.min("label") if "label" in db["d_items"].columns else lit(None).cast("string")
    )
    labels = db["d_items"].groupBy("itemid").agg(label.alias("label"))
    return save_table(
        lookup_join(item_index, labels, ["itemid"]),
        f"{folder}/item_index",
        "item-index",
    )


class BinaryTask(ABC):
    """Base class for tasks whose ``target`` is 0 or 1. Subclasses implement ``label_studies``."""

    name: str
    target: str
    horizon: timedelta

    @abstractmethod
    def label_studies(self, db: Database) -> DataFrame:
        """Return rows from ``get_timestamped_studies`` with the ``target`` column added."""

    def table(self, db: Database) -> DataFrame:
        """Build the annotated task table of study time, patient and label."""
        labeled = self.label_studies(db).select("study_time", "subject_id", self.target)
        return annotate_table(
            labeled, TableKeys(None, {"subject_id": "patients"}, "study_time")
        )


@dataclass(frozen=True)
class EventOnsetTask(BinaryTask):
    """Predict whether a procedure with a dictionary label in ``labels`` starts within the horizon."""

    name: str = "ventilation"
    target: str = "ventilation_24h"
    horizon: timedelta = timedelta(hours=24)
    labels: tuple[str, ...] = VENTILATION_LABELS

    def onsets(self, procedures: DataFrame, items: DataFrame) -> DataFrame:
        """Filter procedures by ``labels``. Warn and return no rows if no item code matches."""
        return filter_by_code_label(procedures, items, "itemid", self.labels)

    def label_studies(self, db: Database) -> DataFrame:
        return self.flag(
            get_timestamped_studies(db),
            self.onsets(db["procedureevents"], db["d_items"]),
        )

    def flag(self, studies: DataFrame, onsets: DataFrame) -> DataFrame:
        """Label ``studies`` using only the given onsets."""
        return flag_future_event(
            studies, onsets, STUDY_TO_PROCEDURE, self.horizon, self.target
        )


@dataclass(frozen=True)
class ProgressionTask(BinaryTask):
    """Predict whether a later study of the same patient shows ``finding`` within the horizon.

    The output has one row per reading: none for a study without findings, two for one read twice.
    """

    name: str = "pneumonia"
    target: str = "pneumonia_next_7d"
    horizon: timedelta = timedelta(days=7)
    finding: str = "pneumonia"
    uncertain: UncertainPolicy = "ones"

    def label_studies(self, db: Database) -> DataFrame:
        positive = is_positive(self.finding, self.uncertain).alias("is_positive")
        readings = db["findings"].select("study_id", positive)
        return self.flag(
            align_labels(get_timestamped_studies(db), readings, "study_id")
        ).drop("is_positive")

    def flag(self, studies: DataFrame) -> DataFrame:
        """Label ``studies`` using its own ``is_positive`` rows as the events."""
        flags = {self.target: col("is_positive")}
        return flag_future_self(
            studies, "subject_id", "study_time", self.horizon, flags
        )


@dataclass(frozen=True)
class LinkTask:
    """Predict which procedures start within the horizon, evaluated on the ``top_k`` predictions.

    Procedures are identified by node index: the position of their code in the sorted dictionary.
    """

    name: str = "procedure_link"
    horizon: timedelta = timedelta(hours=24)
    top_k: int = 12

    target = "itemid"

    def table(self, db: Database, distinct: bool = False) -> DataFrame:
        """Build the annotated task table of study time, patient and ascending node indices."""
        return self.link(
            get_timestamped_studies(db),
            db["procedureevents"],
            build_item_index(db),
            distinct,
        )

    def save(self, db: Database, folder: str) -> tuple[DataFrame, DataFrame]:
        """Save the task table and its ``item_index`` under ``folder``, and return both."""
        item_index, studies = run_jobs_concurrently(
            db.spark,
            lambda: save_item_index(db, folder),
            lambda: get_timestamped_studies(db),
        )
        task_df = self.link(studies, db["procedureevents"], item_index)
        return save_table(task_df, folder, self.name), item_index

    def link(
        self,
        studies: DataFrame,
        procedures: DataFrame,
        item_index: DataFrame,
        distinct: bool = False,
    ) -> DataFrame:
        """Build the task table from the given procedures; ``distinct`` deduplicates the indices.

        Studies with the same patient and timestamp share one row, with the procedures repeated
        per study. Studies are pre-aggregated so that each group joins to the procedures only once.
        """
        group_keys = ["study_time", "subject_id"]
        study_counts = studies.groupBy(*group_keys).agg(count("*").alias("studies"))
        events = procedures.select("subject_id", "starttime", "itemid")
        join_args = (
            remap_keys(events, item_index, "itemid"),
            STUDY_TO_PROCEDURE,
            self.horizon,
        )
        if distinct:
            future_items = future_event_kinds(study_counts, *join_args, kind="itemid")
            task_df = collect_distinct_targets(future_items, group_keys, "itemid")
        else:
            joined = join_future_events(study_counts, *join_args)
            task_df = collect_targets(joined, group_keys, "itemid", weight="studies")
        foreign_keys = {"subject_id": "patients", "itemid": "d_items"}
        return annotate_table(task_df, TableKeys(None, foreign_keys, "study_time"))


VENTILATION = EventOnsetTask()
PNEUMONIA = ProgressionTask()
PROCEDURE_LINKS = LinkTask()
