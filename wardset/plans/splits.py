"""Jobs that split tables and tasks by time into training, validation and test data."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, size

from wardset.clinical.extract import open_database
from wardset.clinical.settings import DEFAULT_SETTINGS, Settings
from wardset.clinical.tasks import PNEUMONIA, PROCEDURE_LINKS, VENTILATION
from wardset.operators.annotations import detect_time_column, table_keys
from wardset.operators.joins import stack_tables, union_all
from wardset.operators.reports import with_empty_groups
from wardset.operators.splits import (
    SPLITS,
    approx_cutoffs,
    purged_split,
    split_sizes,
    temporal_split,
)
from wardset.session import map_concurrently
from wardset.sources.saved import save_table
from wardset.sources.tables import scan_table
from wardset.sources.workspace import checkpoint_table, resolve_output_folder

_EVENT_TABLES = ("icustays", "procedureevents", "chartevents")
_UNTIMED_SPLIT = "none"


def split_cutoffs(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the exact 70/15/15 cutoff timestamps and split sizes for the cohort's studies."""
    return split_sizes(open_database(spark, source, settings)["studies"], "study_time")


def split_cutoffs_by_table(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact 70/15/15 cutoff timestamps for each unfiltered event table."""

    def compute_sizes(name: str) -> DataFrame:
        table = scan_table(spark, source, name)
        return split_sizes(table, detect_time_column(table))

    return stack_tables(
        map_concurrently(spark, compute_sizes, _EVENT_TABLES), "table_name"
    )


def approx_split_cutoffs(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the 70/15/15 cutoff timestamps for all measurements in a single pass."""
    return approx_cutoffs(scan_table(spark, source, "chartevents"), "charttime")


def split_database(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save each timestamped table partitioned by split, and return row and patient counts.

    All tables use the studies' cutoffs. Rows with a null timestamp go to the split ``none``.
    """
    folder = resolve_output_folder(spark, output, "splits")
    db = open_database(spark, source, settings)
    tables = {
        name: temporal_split(
            db[name], table_keys(db[name]).time_column, db.cutoffs, _UNTIMED_SPLIT
        )
        for name in (*_EVENT_TABLES, "studies")
    }

    def save_partitioned(name: str) -> DataFrame:
        saved = save_table(
            tables[name], f"{folder}/{name}", name, partition_by=["split"]
        )
        return saved.select("split", "subject_id")

    rows = stack_tables(map_concurrently(spark, save_partitioned, tables), "table_name")
    counts = rows.groupBy("table_name", "split").agg(
        count("*").alias("row_count"),
        count_distinct("subject_id").alias("patient_count"),
    )
    return with_empty_groups(
        counts, {"table_name": list(tables), "split": (*SPLITS, _UNTIMED_SPLIT)}
    )


def split_task_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save a table per task and split to ``output/TASK/SPLIT``, and return summary statistics."""
    folder = resolve_output_folder(spark, output, "tasks")
    db = open_database(spark, source, settings)
    cutoffs = db.cutoffs
    tasks = {task.name: task for task in (VENTILATION, PNEUMONIA, PROCEDURE_LINKS)}
    tables = map_concurrently(
        spark, lambda name: checkpoint_table(tasks[name].table(db)), tasks
    )

    def save_split(task_split: tuple[str, str]) -> DataFrame:
        name, split = task_split
        rows = temporal_split(tables[name], "study_time", cutoffs).where(
            col("split") == split
        )
        target = col(tasks[name].target)
        return save_table(rows.drop("split"), f"{folder}/{name}/{split}", name).select(
            lit(name).alias("task"),
            lit(split).alias("split"),
            "subject_id",
            "study_time",
            (size(target) if tasks[name] is PROCEDURE_LINKS else target).alias(
                "targets"
            ),
        )

    saved = union_all(
        map_concurrently(spark, save_split, product(tasks, SPLITS)).values()
    )
    stats = saved.groupBy("task", "split").agg(
        count("*").alias("row_count"),
        count_distinct("subject_id").alias("patient_count"),
        F.sum("targets").alias("target_count"),
        F.min("study_time").alias("first_time"),
        F.max("study_time").alias("last_time"),
    )
    return with_empty_groups(stats, {"task": list(tasks), "split": SPLITS})


def purged_task_split(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split both binary tasks, dropping rows whose label would leak data from the next split."""
    db = open_database(spark, source, settings)
    tables = {
        task.name: purged_split(
            task.table(db), "study_time", db.cutoffs, task.horizon
        ).select("split", "study_time", "subject_id", col(task.target).alias("target"))
        for task in (VENTILATION, PNEUMONIA)
    }
    return stack_tables(tables, "task")
