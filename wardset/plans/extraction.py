"""Jobs that filter one table to the cohort and save it with its keys and time column."""

from pyspark.sql import DataFrame, SparkSession

from wardset.clinical.extract import CohortExtract
from wardset.clinical.settings import DEFAULT_SETTINGS, Settings
from wardset.operators.ranking import sort_table
from wardset.sources.saved import save_table


def extract_stays(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save the cohort's ICU stays with their length of stay, sorted by patient."""
    stays = CohortExtract(spark, source, settings).cut("icustays")
    return save_table(sort_table(stays, ["subject_id"]), output, "icustays")


def extract_admissions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save the cohort's admissions, excluding columns that leak timing or outcome."""
    admissions = CohortExtract(spark, source, settings).cut("admissions")
    return save_table(admissions, output, "admissions")


def extract_procedures(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save procedure orders for the cohort's stays, excluding columns that leak future data."""
    procedures = CohortExtract(spark, source, settings).cut("procedureevents")
    return save_table(procedures, output, "procedureevents")


def extract_items(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save the item dictionary unfiltered, so node indices are consistent across cohorts."""
    return save_table(
        CohortExtract(spark, source, settings).cut("d_items"), output, "d_items"
    )


def extract_measurements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save the purely numeric bedside measurements for the cohort's stays."""
    measurements = CohortExtract(spark, source, settings).cut("chartevents")
    return save_table(measurements, output, "chartevents")


def extract_studies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save one timestamped row per X-ray study in the cohort, taken from its first image."""
    return save_table(
        CohortExtract(spark, source, settings).cut("studies"), output, "studies"
    )


def extract_findings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save the cohort's X-ray findings and log how many were dropped with no matching study."""
    extract = CohortExtract(spark, source, settings)
    extract.report_orphan_findings()
    return save_table(extract.cut("findings"), output, "findings")
