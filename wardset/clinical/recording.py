"""Determine when cohort events became available to clinical staff, based on recording time.

Some events are recorded days late. Training on event time leaks rows that would not have been
available at prediction time.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, isnotnull, when

from wardset.clinical.database import Database
from wardset.clinical.extract import CohortExtract, open_database
from wardset.clinical.schema import RECORDING_TIME_COLUMNS
from wardset.clinical.settings import Settings
from wardset.operators.annotations import annotate_table, table_keys
from wardset.operators.cleaning import standardize_names

KNOWN_TIME = "known_time"


def open_with_recording_times(
    spark: SparkSession, source: str, settings: Settings
) -> Database:
    """Open a database like ``open_database``, but always retain recording times in an extract."""
    db = open_database(spark, source, settings)
    if not isinstance(db, CohortExtract):
        return db
    drop_cols = {
        name: set(cols) - {RECORDING_TIME_COLUMNS.get(name)}
        for name, cols in settings.drop.items()
    }
    return CohortExtract(spark, source, replace(settings, drop=drop_cols))


def with_known_time(db: Database, name: str) -> DataFrame:
    """Add ``known_time`` as an event table's time column. Other tables are returned unchanged.

    ``known_time`` is the later of the event time and the recording time. It falls back to the event
    time if the recording time is null, and is null if the event time is null.
    """
    if name not in RECORDING_TIME_COLUMNS:
        return db[name]
    recorded = RECORDING_TIME_COLUMNS[name]
    keys = table_keys(db[name])
    df = standardize_names(db[name], [recorded])
    if recorded not in df.columns:
        raise ValueError(
            f"{name} has no {recorded}, so rows that were entered late cannot be told apart. "
            "Start from raw tables that have it, or build the database without dropping it."
        )
    known_time = when(isnotnull(keys.time_column), greatest(keys.time_column, recorded))
    return annotate_table(
        df.withColumn(KNOWN_TIME, known_time), replace(keys, time_column=KNOWN_TIME)
    )
