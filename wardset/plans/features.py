"""Jobs that compute patient history features as of each X-ray, for use by the task models."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardset.clinical.database import Database
from wardset.clinical.extract import open_database
from wardset.clinical.recording import (
    KNOWN_TIME,
    open_with_recording_times,
    with_known_time,
)
from wardset.clinical.settings import DEFAULT_SETTINGS, Settings
from wardset.clinical.tasks import get_timestamped_studies
from wardset.operators.history import summarize_history
from wardset.operators.joins import stack_tables
from wardset.operators.splits import temporal_split
from wardset.operators.temporal import Timeline
from wardset.sources.saved import save_table
from wardset.sources.workspace import removing_intermediates

# Maps each event table to its (time column, value column).
_EVENTS = {
    "chartevents": ("charttime", "valuenum"),
    "procedureevents": ("starttime", None),
}


def study_history_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    window_hours: int = 24,
) -> DataFrame:
    """Aggregate the patient's measurements and procedures by item code as of each study.

    Each row holds the code's event count, latest time and latest value, plus the count, min, max
    and mean over the last ``window_hours``. Procedures have no values. Events after the study are
    excluded. The output is partitioned by split.
    """
    db = open_database(spark, source, settings)
    return _save_history(db, output, window_hours, as_recorded=False)


def recorded_history_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    window_hours: int = 24,
) -> DataFrame:
    """Aggregate each study's history using only events recorded by the study time.

    This is the point-in-time correct version of ``study_history_features``: late-arriving events
    never change the features. If the source is a built database, it must include recording times.
    """
    db = open_with_recording_times(spark, source, settings)
    return _save_history(db, output, window_hours, as_recorded=True)


def _save_history(
    db: Database, output: str | None, window_hours: int, as_recorded: bool
) -> DataFrame:
    def select_events(name: str, time_col: str, value_col: str | None) -> DataFrame:
        columns = (
            "subject_id",
            "itemid",
            f"{time_col} AS time",
            f"double({value_col or 'NULL'}) AS value",
        )
        if as_recorded:
            return with_known_time(db, name).selectExpr(*columns, KNOWN_TIME)
        return db[name].selectExpr(*columns)

    events = {name: select_events(name, *columns) for name, columns in _EVENTS.items()}
    with removing_intermediates():
        history = summarize_history(
            get_timestamped_studies(db),
            stack_tables(events, "source_table"),
            Timeline("subject_id", "study_time", "time"),
            kinds=["source_table", "itemid"],
            value="value",
            window=timedelta(hours=window_hours),
            recorded=KNOWN_TIME if as_recorded else None,
        )
        window_stats = ("count", "min", "max", "mean")
        features = temporal_split(history, "study_time", db.cutoffs).select(
            *(
                "study_id",
                "source_table",
                "itemid",
                "subject_id",
                "study_time",
                "split",
            ),
            *("event_count", "last_time", "last_value"),
            *(
                col(f"recent_{stat}").alias(f"{stat}_{window_hours}h")
                for stat in window_stats
            ),
        )
        return save_table(features, output, "history-features", partition_by=["split"])
