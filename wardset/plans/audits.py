"""Jobs that audit the labels and splits for ambiguity and data leakage."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from wardset.clinical.extract import CohortExtract, open_database
from wardset.clinical.schema import RECORDING_TIME_COLUMNS
from wardset.clinical.settings import DEFAULT_SETTINGS, Settings
from wardset.clinical.tasks import PNEUMONIA, VENTILATION, get_timestamped_studies
from wardset.functions.times import timestamp_literal, to_seconds
from wardset.operators.annotations import table_keys
from wardset.operators.joins import lookup_join, stack_tables
from wardset.operators.labels import align_labels, is_positive
from wardset.operators.splits import SPLITS, temporal_split
from wardset.operators.temporal import count_open_intervals, flag_future_self
from wardset.sources.workspace import checkpoint_table


def ventilation_risk_status(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each study by whether the patient was in their cohort stay and on a ventilator.

    The first matching status applies: ``ventilated`` if ventilation is ongoing, ``outside_stay``
    if the label window does not overlap the stay, ``unknown`` if a ventilation with no start time
    may be ongoing, and otherwise ``at_risk``. Missing stay times are filled from
    ``icustay_detail``, and a missing ventilation end time defaults to the end of the stay.

    Only ``outside_stay`` marks easy negatives, which inflate evaluation metrics. Ventilated
    patients often get another order, so their positive labels are renewals rather than onsets.
    """
    db = CohortExtract(spark, source, settings)
    stays = checkpoint_table(_stay_times(db))
    last_outtimes = stays.groupBy("subject_id").agg(F.max("outtime").alias("outtime"))
    orders = VENTILATION.onsets(db.scope(db.source["procedureevents"]), db["d_items"])
    ventilations = lookup_join(orders, last_outtimes, ["subject_id"]).select(
        "subject_id", "starttime", coalesce("endtime", "outtime")
    )
    min_timestamp = timestamp_literal(datetime.min)
    intervals = {
        "stays": stays.withColumn("intime", col("intime") - lit(VENTILATION.horizon)),
        "ventilations": ventilations,
        "undated": ventilations.where("starttime IS NULL").withColumn(
            "starttime", min_timestamp
        ),
    }
    studies = count_open_intervals(
        get_timestamped_studies(db), "subject_id", "study_time", intervals
    )
    status = (
        when(col("ventilations") > 0, "ventilated")
        .when(col("stays") == 0, "outside_stay")
        .when(col("undated") > 0, "unknown")
        .otherwise("at_risk")
    )
    return VENTILATION.flag(
        studies.withColumn("status", status).drop(*intervals), orders
    )


def pneumonia_follow_up_status(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each study that has a findings record by the evidence for its pneumonia label.

    A positive is ``persisting`` if the study already shows pneumonia, otherwise ``new``. A negative
    is ``ruled_out`` if a later study in the window has a findings record, otherwise ``unobserved``.
    """
    db = open_database(spark, source, settings)
    has_pneumonia = bool_or(is_positive(PNEUMONIA.finding, PNEUMONIA.uncertain)).alias(
        "shown"
    )
    per_study = db["findings"].groupBy("study_id").agg(has_pneumonia)
    studies = align_labels(get_timestamped_studies(db), per_study, "study_id")
    flags = {PNEUMONIA.target: col("shown"), "is_followed": lit(True)}
    has_positive_label = col(PNEUMONIA.target) == 1
    status = (
        when(has_positive_label & col("shown"), "persisting")
        .when(has_positive_label, "new")
        .when(col("is_followed") == 1, "ruled_out")
        .otherwise("unobserved")
    )
    return flag_future_self(
        studies, "subject_id", "study_time", PNEUMONIA.horizon, flags
    ).select(
        "study_id", "subject_id", "study_time", status.alias("status"), PNEUMONIA.target
    )


def split_patient_overlap(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count patients and studies by the set of splits that each patient has studies in.

    A temporal split can put a patient in both the training and test sets; this measures how often.
    """
    db = open_database(spark, source, settings)
    studies = temporal_split(get_timestamped_studies(db), "study_time", db.cutoffs)
    memberships = {f"in_{split}": bool_or(col("split") == split) for split in SPLITS}
    patients = studies.groupBy("subject_id").agg(
        *(flag.alias(name) for name, flag in memberships.items()),
        count("*").alias("studies"),
    )
    return patients.groupBy(*memberships).agg(
        count("*").alias("patient_count"), F.sum("studies").alias("study_count")
    )


def late_entries_by_split(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count events by the split they occurred in and the split they became available in.

    Where the two differ, splitting on event time leaks late-arriving rows to the model.
    ``max_delay_seconds`` is the longest recording delay, or null if no row has a recording time.
    """
    drop = {
        name: set(cols) - {RECORDING_TIME_COLUMNS.get(name)}
        for name, cols in settings.drop.items()
    }
    db = CohortExtract(spark, source, replace(settings, drop=drop))

    def count_events(name: str, recorded: str) -> DataFrame:
        time_col = table_keys(db[name]).time_column
        events = temporal_split(db[name].dropna(subset=time_col), time_col, db.cutoffs)
        events = events.withColumnRenamed("split", "event_split")
        delay = to_seconds(col(recorded)) - to_seconds(col(time_col))
        with_splits = temporal_split(events, time_col, db.cutoffs, recorded=recorded)
        return with_splits.groupBy(
            "event_split", col("split").alias("known_split")
        ).agg(
            count("*").alias("row_count"),
            count_distinct("subject_id").alias("patient_count"),
            F.max(delay).alias("max_delay_seconds"),
        )

    counts = {
        name: count_events(name, recorded)
        for name, recorded in RECORDING_TIME_COLUMNS.items()
    }
    return stack_tables(counts, "table_name")


def _stay_times(db: CohortExtract) -> DataFrame:
    """Return each cohort stay's patient, start and end, filling null times from the stay details."""
    details = db.source["icustay_detail"].groupBy("stay_id")
    details = details.agg(
        F.min("icu_intime").alias("entered"), F.max("icu_outtime").alias("left")
    )
    return lookup_join(db.scope(db.source["icustays"]), details, ["stay_id"]).select(
        "subject_id",
        coalesce("intime", "entered").alias("intime"),
        coalesce("outtime", "left").alias("outtime"),
    )
