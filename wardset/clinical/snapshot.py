"""Point-in-time snapshots of the cohort database."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from wardset.clinical.database import Database
from wardset.clinical.extract import CohortExtract
from wardset.clinical.schema import DATABASE_TABLES, RECORDING_TIME_COLUMNS
from wardset.functions.times import SECONDS_PER_DAY, timestamp_literal, to_seconds
from wardset.operators.annotations import annotate_table, table_keys
from wardset.operators.cleaning import standardize_names
from wardset.operators.joins import lookup_join, semi_join, union_all
from wardset.operators.splits import recorded_before
from wardset.sources.tables import Source
from wardset.sources.workspace import checkpoint_table

_STAY_KEYS = ["subject_id", "stay_id"]


def database_before(
    db: Database,
    cutoff: datetime,
    source: Source | None = None,
    trust_event_times: bool = False,
) -> Database:
    """Return a snapshot of ``db`` containing only data known before ``cutoff``.

    - Events and studies are kept if they precede the cutoff. Findings are kept if their study is.
    - Events must also be recorded before the cutoff, using event time if recording time is missing.
      A database built without recording times requires ``trust_event_times``.
    - Stays are filtered by start time or, if that is null, by the patient's events in the stay.
      Admissions are filtered by admission time in ``source`` or, without it, by their stays.
    - Patients are kept if any of their rows remain. Age is measured at admission, so it is null
      until the patient is admitted.
    - Foreign keys to removed stays or admissions are set to null to avoid creating orphans.
    - Durations and outcomes are set to null unless the record is known to have ended, as are all
      timestamps at or after the cutoff.
    """
    cutoff_ts = timestamp_literal(cutoff)
    recorded_tables = {
        name: _filter_recorded_before(db, name, cutoff_ts, trust_event_times)
        for name in db
    }
    tables = {
        name: _snapshot_table(df, cutoff_ts) for name, df in recorded_tables.items()
    }
    if "findings" in tables:
        studies_df = _snapshot_table(db["studies"], cutoff_ts)
        tables["findings"] = semi_join(db["findings"], studies_df, "study_id")
    event_dfs = [
        tables[name] for name in ("procedureevents", "chartevents") if name in tables
    ]
    tables["icustays"] = stays_df = checkpoint_table(
        _snapshot_stays(db["icustays"], event_dfs, cutoff_ts, source)
    )
    admitted_df = (
        source["admissions"].where(col("admittime") < cutoff_ts) if source else stays_df
    )
    if "admissions" in tables:
        admissions_df = semi_join(tables["admissions"], admitted_df, "hadm_id")
        has_ended = _column_or_null(admissions_df, "dischtime") < cutoff_ts
        outcome_cols = ["discharge_location", "hospital_expire_flag"]
        tables["admissions"] = _nullify_unless(admissions_df, has_ended, outcome_cols)
    if "procedureevents" in tables:
        tables["procedureevents"] = _mask_ongoing_procedures(
            tables["procedureevents"], cutoff_ts
        )

    for parent, key in (("icustays", "stay_id"), ("admissions", "hadm_id")):
        if parent in tables:
            removed_keys_df = checkpoint_table(
                db[parent].select(key).subtract(tables[parent].select(key))
            )
            for name, df in tables.items():
                if key in table_keys(db[name]).foreign_keys:
                    tables[name] = _nullify_for_keys(df, removed_keys_df, [key])
    if "patients" in tables:
        tables["patients"] = _snapshot_patients(tables, admitted_df)
    annotated_tables = {
        name: annotate_table(tables[name], table_keys(db[name])) for name in db
    }
    return Database(db.spark, annotated_tables, db.cutoffs)


def _filter_recorded_before(
    db: Database, name: str, cutoff_ts: Column, trust_event_times: bool
) -> DataFrame:
    """Drop rows recorded at or after ``cutoff_ts``, recomputing an extract's table if needed."""
    column = RECORDING_TIME_COLUMNS.get(name)
    if column is None:
        return db[name]
    if column in db[name].columns:
        return recorded_before(db[name], column, cutoff_ts)
    if isinstance(db, CohortExtract):
        raw_df = standardize_names(db.source[DATABASE_TABLES[name]], [column])
        has_recording_time = column in raw_df.columns
        return (
            db.cut(name, recorded_before(raw_df, column, cutoff_ts))
            if has_recording_time
            else db[name]
        )
    if not trust_event_times:
        raise ValueError(
            f"{name} was saved without {column}, so rows that were entered late cannot be told "
            "apart. Start from the raw tables, keep that column, or set trust_event_times."
        )
    return db[name]


def _snapshot_table(df: DataFrame, cutoff_ts: Column) -> DataFrame:
    time_col = table_keys(df).time_column
    other_time_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz" and name != time_col
    ]
    filtered_df = df.where(col(time_col) < cutoff_ts) if time_col else df
    return filtered_df.withColumns(
        {name: when(col(name) < cutoff_ts, col(name)) for name in other_time_cols}
    )


def _snapshot_stays(
    stays_df: DataFrame,
    event_dfs: list[DataFrame],
    cutoff_ts: Column,
    source: Source | None,
) -> DataFrame:
    started_df = stays_df.where(col("intime") < cutoff_ts)
    if key_dfs := [
        df.select(_STAY_KEYS) for df in event_dfs if set(_STAY_KEYS) <= set(df.columns)
    ]:
        undated_df = stays_df.where("intime IS NULL")
        started_df = started_df.unionByName(
            lookup_join(
                undated_df, union_all(key_dfs).distinct(), _STAY_KEYS, "left_semi"
            )
        )
    has_ended = _ends_before(
        cutoff_ts, "intime", _column_or_null(stays_df, "los_icu") * SECONDS_PER_DAY
    )
    started_df = _nullify_unless(started_df, has_ended, ["los_icu"])
    if not source:
        return started_df
    # Length of stay is rounded and may disagree with the recorded end time.
    ongoing_df = source["icustays"].where(col("outtime") >= cutoff_ts).select("stay_id")
    return _nullify_for_keys(started_df, ongoing_df.distinct(), ["los_icu"])


def _mask_ongoing_procedures(procedures_df: DataFrame, cutoff_ts: Column) -> DataFrame:
    """Set duration (``value``) and status to null unless the procedure ended before the cutoff.

    Unknown duration units are treated as days, the longest unit.
    """
    unit = _column_or_null(procedures_df, "valueuom")
    seconds_per_unit = (
        when(unit == "min", 60).when(unit == "hour", 3_600).otherwise(SECONDS_PER_DAY)
    )
    has_ended = _ends_before(
        cutoff_ts,
        "starttime",
        _column_or_null(procedures_df, "value") * seconds_per_unit,
    )
    return _nullify_unless(procedures_df, has_ended, ["value", "statusdescription"])


def _snapshot_patients(
    tables: dict[str, DataFrame], admitted_df: DataFrame
) -> DataFrame:
    child_dfs = [
        df
        for name, df in tables.items()
        if name != "patients" and "subject_id" in df.columns
    ]
    subject_ids_df = union_all(df.select("subject_id") for df in child_dfs).distinct()
    patients_df = lookup_join(
        tables["patients"], subject_ids_df, ["subject_id"], "left_semi"
    )
    for known_df, key, *dependent_cols in (
        (admitted_df, "hadm_id", "age"),
        (tables["icustays"], "stay_id"),
    ):
        future_keys_df = tables["patients"].select(key).subtract(known_df.select(key))
        patients_df = _nullify_for_keys(
            patients_df, future_keys_df, [key, *dependent_cols]
        )
    return patients_df


def _ends_before(cutoff_ts: Column, start_col: str, duration_seconds: Column) -> Column:
    return to_seconds(col(start_col)) + duration_seconds < to_seconds(cutoff_ts)


def _column_or_null(df: DataFrame, name: str) -> Column:
    """Return the column, or a null literal if the settings dropped it."""
    return col(name) if name in df.columns else lit(None)


def _nullify_unless(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    existing_cols = [name for name in columns if name in df.columns]
    return df.withColumns({name: when(condition, col(name)) for name in existing_cols})


def _nullify_for_keys(
    df: DataFrame, keys_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Set ``columns`` to null in rows matching ``keys_df``, which must contain distinct keys."""
    flagged_df = lookup_join(
        df, keys_df.withColumn("_is_listed", lit(True)), keys_df.columns
    )
    return _nullify_unless(flagged_df, isnull("_is_listed"), columns).drop("_is_listed")
