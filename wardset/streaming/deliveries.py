"""Incremental upserts of procedure orders delivered as batch tables rather than as a stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardset.clinical.extract import CohortExtract
from wardset.clinical.tasks import (
    STUDY_TO_PROCEDURE,
    VENTILATION,
    EventOnsetTask,
    get_timestamped_studies,
)
from wardset.operators.joins import filter_by_batch_keys
from wardset.operators.temporal import count_future_events
from wardset.sources.saved import SavedTable
from wardset.sources.workspace import checkpoint_table, removing_intermediates


class ProcedureUpsertStore:
    """The cohort's procedures and onset labels, stored in ``folder`` and updated batch by batch.

    A redelivered order replaces its existing row. Merges are therefore idempotent, and a
    partially failed merge can be completed by retrying the same batch.
    """

    def __init__(
        self, db: CohortExtract, folder: str, task: EventOnsetTask = VENTILATION
    ):
        self._db = db
        self._task = task
        self.procedures = SavedTable(
            db.spark, f"{folder}/procedures", sort_by=["subject_id"]
        )
        self.labels = SavedTable(db.spark, f"{folder}/labels", sort_by=["subject_id"])

    def merge(self, batch: DataFrame) -> None:
        """Upsert raw orders, one row per ``orderid``, and relabel the affected patients."""
        with removing_intermediates():
            orders = checkpoint_table(self._db.cut("procedureevents", batch))
            self._relabel(orders)
            # Upsert procedures last, so that a retry can still see which rows are being replaced.
            self.procedures.upsert(orders, ["orderid"])

    def changes_since(self, snapshot: DataFrame) -> DataFrame:
        """Return each study's label in an earlier ``labels.read()`` snapshot and its current one."""
        target = col(self._task.target)
        previous_labels = snapshot.select("study_id", target.alias("label_before"))
        return (
            self.labels.read()
            .join(previous_labels, "study_id")
            .select(
                "study_id",
                "subject_id",
                "study_time",
                "label_before",
                target.alias("label_after"),
                "start_count",
            )
        )

    def _relabel(self, orders: DataFrame) -> None:
        studies = get_timestamped_studies(self._db)
        if not self.procedures.exists():
            self.labels.replace(self._label(studies, orders))
            return
        existing = self.procedures.read()
        # A correction may move an order to another patient, so both patients need relabeling.
        replaced = filter_by_batch_keys(existing, orders, "orderid")
        patients = checkpoint_table(
            orders.unionByName(replaced).select("subject_id").distinct()
        )
        unchanged = filter_by_batch_keys(existing, patients, "subject_id").join(
            orders, "orderid", "left_anti"
        )
        studies = filter_by_batch_keys(studies, patients, "subject_id")
        self.labels.upsert(
            self._label(studies, unchanged.unionByName(orders)), ["study_id"]
        )

    def _label(self, studies: DataFrame, procedures: DataFrame) -> DataFrame:
        onsets = self._task.onsets(procedures, self._db["d_items"])
        onset_counts = count_future_events(
            studies, onsets, STUDY_TO_PROCEDURE, self._task.horizon, "start_count"
        )
        return onset_counts.withColumn(
            self._task.target, (col("start_count") > 0).cast("int")
        )
