"""Event-level look-ahead jobs, for tasks with a finer grain than one label per study."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wardset.clinical.extract import open_database
from wardset.clinical.settings import DEFAULT_SETTINGS, Settings
from wardset.clinical.tasks import (
    STUDY_TO_PROCEDURE,
    VENTILATION,
    EventOnsetTask,
    get_timestamped_studies,
)
from wardset.functions.times import to_micros
from wardset.operators import temporal
from wardset.sources.tables import Source, scan_table

_MEASUREMENT_COLUMNS = ("subject_id", "itemid", "charttime")
_DAY = timedelta(hours=24)


def flag_future_event(
    spark: SparkSession, source: str, task: EventOnsetTask = VENTILATION
) -> DataFrame:
    """Flag every bedside measurement by whether ventilation starts within the next 24 hours."""
    tables = Source(spark, source)
    anchors = temporal.filter_valid_anchors(tables["chartevents"], "charttime")
    return temporal.flag_future_event(
        anchors.select(*_MEASUREMENT_COLUMNS),
        task.onsets(tables["procedureevents"], tables["d_items"]),
        temporal.Timeline("subject_id", "charttime", "starttime"),
        task.horizon,
        task.target,
        measure_first=True,
    )


def flag_future_self(spark: SparkSession, source: str) -> DataFrame:
    """Flag every bedside measurement by whether a later one raises a warning within 24 hours."""
    anchors = temporal.filter_valid_anchors(
        scan_table(spark, source, "chartevents"), "charttime"
    )
    flags = {"warning_24h": col("warning") == 1}
    flagged = temporal.flag_future_self(
        anchors, "subject_id", "charttime", _DAY, flags, measure_first=True
    )
    return flagged.select(*_MEASUREMENT_COLUMNS, *flags)


def join_future_events(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    horizon: timedelta = _DAY,
) -> DataFrame:
    """Join each study to later procedures within ``horizon``, with their label and delay."""
    db = open_database(spark, source, settings)
    orders = db["procedureevents"].select(
        "orderid", "subject_id", "itemid", "starttime"
    )
    labelled_orders = orders.join(
        db["d_items"].select("itemid", "label"), "itemid", "left"
    )
    pairs = temporal.join_future_events(
        get_timestamped_studies(db).withColumn(
            "study_micros", to_micros(col("study_time"))
        ),
        labelled_orders.withColumn("start_micros", to_micros(col("starttime"))),
        STUDY_TO_PROCEDURE,
        horizon,
    )
    delay = expr("start_micros - study_micros AS delay_micros")
    return pairs.select(
        "study_id", "orderid", "subject_id", "study_time", "itemid", "label", delay
    )
