"""Jobs that label the X-ray studies and help to choose a task's settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from wardset.clinical.extract import open_database
from wardset.clinical.schema import FINDINGS
from wardset.clinical.settings import DEFAULT_SETTINGS, Settings
from wardset.clinical.tasks import (
    PNEUMONIA,
    PROCEDURE_LINKS,
    STUDY_TO_PROCEDURE,
    VENTILATION,
    EventOnsetTask,
    LinkTask,
    ProgressionTask,
    get_timestamped_studies,
)
from wardset.operators.labels import (
    UNCERTAIN_POLICIES,
    align_labels,
    is_positive,
    label_prevalence,
    prevalence_percent,
)
from wardset.operators.reports import explode_rows, with_empty_groups
from wardset.operators.temporal import (
    Timeline,
    flag_by_horizon,
    flag_future_self,
    future_event_kinds,
)
from wardset.sources.saved import save_table
from wardset.sources.workspace import checkpoint_table, resolve_output_folder


def ventilation_task(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    task: EventOnsetTask = VENTILATION,
) -> DataFrame:
    """Save for each X-ray study whether invasive ventilation starts within the next 24 hours."""
    return save_table(
        task.table(open_database(spark, source, settings)), output, task.name
    )


def pneumonia_task(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    task: ProgressionTask = PNEUMONIA,
) -> DataFrame:
    """Save a label per X-ray reading: whether a later study shows pneumonia within seven days."""
    return save_table(
        task.table(open_database(spark, source, settings)), output, task.name
    )


def procedure_link_task(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    task: LinkTask = PROCEDURE_LINKS,
) -> DataFrame:
    """Save the procedures that start within the next 24 hours, per patient and X-ray timestamp.

    Procedures are listed by node index. The ``item_index`` table under the output maps each index
    to its item.
    """
    db = open_database(spark, source, settings)
    return task.save(db, resolve_output_folder(spark, output, task.name))[0]


def ventilation_prevalence(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    task: EventOnsetTask = VENTILATION,
) -> DataFrame:
    """Report the total and positive study counts for the ventilation task."""
    return label_prevalence(
        task.label_studies(open_database(spark, source, settings)), task.target
    )


def ventilation_by_horizon(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    hours: Sequence[int] = (6, 12, 24, 48, 168),
) -> DataFrame:
    """Label each study for ventilation at several horizons, in one pass over the procedures."""
    db = open_database(spark, source, settings)
    onsets = VENTILATION.onsets(db["procedureevents"], db["d_items"])
    labels = flag_by_horizon(
        get_timestamped_studies(db), onsets, STUDY_TO_PROCEDURE, hours, "ventilation"
    )
    return labels.select(
        "study_id", "horizon_hours", "subject_id", "study_time", "ventilation"
    )


def onset_prevalence_by_procedure(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how often each procedure follows a study within a day, to find usable onset tasks."""
    db = open_database(spark, source, settings)
    studies = get_timestamped_studies(db)
    item_labels = (
        db["d_items"].select("itemid", "label").where(col("label").isNotNull())
    )
    procedures = db["procedureevents"].join(item_labels, "itemid")
    future_procedures = future_event_kinds(
        studies, procedures, STUDY_TO_PROCEDURE, VENTILATION.horizon, "label"
    )
    # Union all procedures with a null study_id so that those matching no study are still reported.
    rows = future_procedures.select("label", "study_id").unionByName(
        procedures.select("label"), allowMissingColumns=True
    )
    total = lit(studies.count()).cast("long")
    positives = count("study_id")
    return rows.groupBy("label").agg(
        total.alias("total_samples"),
        positives.alias("positive_samples"),
        prevalence_percent(positives, total),
    )


def progression_all_findings(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    findings: Sequence[str] = FINDINGS,
) -> DataFrame:
    """Flag whether each finding is present in each study and within the next seven days."""
    db = open_database(spark, source, settings)
    current_flags = (
        db["findings"]
        .groupBy("study_id")
        .agg(*(bool_or(is_positive(name)).alias(name) for name in findings))
    )
    studies = align_labels(get_timestamped_studies(db), current_flags, "study_id")
    later_flags = {f"later_{name}": col(name) for name in findings}
    labelled = flag_future_self(
        studies, "subject_id", "study_time", PNEUMONIA.horizon, later_flags
    )
    per_finding = explode_rows(
        {
            "study_id": col("study_id"),
            "finding": name,
            "subject_id": col("subject_id"),
            "study_time": col("study_time"),
            "present_now": col(name).cast("int"),
            "present_next_7d": col(f"later_{name}"),
        }
        for name in findings
    )
    return labelled.select(per_finding)


def pneumonia_label_variants(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: Sequence[int] = (1, 4, 7),
) -> DataFrame:
    """Report how the pneumonia labels vary by horizon and uncertainty policy."""
    db = open_database(spark, source, settings)
    per_study = (
        db["findings"]
        .groupBy("study_id")
        .agg(
            count("*").alias("readings"),
            *(
                bool_or(is_positive(PNEUMONIA.finding, p)).alias(p)
                for p in UNCERTAIN_POLICIES
            ),
        )
    )
    studies = checkpoint_table(
        align_labels(get_timestamped_studies(db), per_study, "study_id")
    )
    baseline = PNEUMONIA.flag(
        studies.withColumn("is_positive", col(PNEUMONIA.uncertain))
    )
    variants = flag_by_horizon(
        baseline,
        studies,
        Timeline("subject_id", "study_time", "study_time"),
        [24 * n for n in days],
        {f"label_{policy}": col(policy) for policy in UNCERTAIN_POLICIES},
    )
    per_policy = variants.select(
        (col("horizon_hours") / 24).cast("int").alias("horizon_days"),
        explode_rows(
            {"policy": p, "label": col(f"label_{p}")} for p in UNCERTAIN_POLICIES
        ),
        PNEUMONIA.target,
        "readings",
    )
    reading_count = col("readings")
    label = col("label")
    counts = per_policy.groupBy("horizon_days", "policy").agg(
        F.sum(reading_count).alias("total_samples"),
        F.sum(reading_count * label).alias("positive_samples"),
        F.sum(reading_count * F.abs(label - col(PNEUMONIA.target))).alias(
            "changed_samples"
        ),
    )
    report = with_empty_groups(
        counts, {"horizon_days": days, "policy": list(UNCERTAIN_POLICIES)}
    )
    return report.select(
        "*", prevalence_percent(col("positive_samples"), col("total_samples"))
    )
