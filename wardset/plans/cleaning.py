"""Jobs that clean entire raw tables, without cohort filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from wardset.clinical.schema import FINDINGS, KEY_OWNERS
from wardset.functions.numbers import (
    matches_float_repr,
    matches_numeric_value,
    nan_to_null,
)
from wardset.operators import cleaning, labels
from wardset.operators.cohort import COHORT_KEYS
from wardset.operators.joins import stack_tables
from wardset.sources.tables import Source, scan_table


def normalize_types(spark: SparkSession, source: str) -> DataFrame:
    """Widen integer columns in the procedure orders and fill missing non-key numbers with 0."""
    procedures = scan_table(spark, source, "procedureevents")
    return cleaning.normalize_types(procedures, keys=KEY_OWNERS, fill=["value"])


def coerce_timestamps(spark: SparkSession, source: str) -> DataFrame:
    """Convert all admission time columns to timestamps, including manually entered ones."""
    admissions = cleaning.coerce_timestamps(scan_table(spark, source, "admissions"))
    time_cols = [name for name, dtype in admissions.dtypes if dtype == "timestamp_ntz"]
    return admissions.select("hadm_id", *time_cols)


def coerce_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Return each chart event's raw value and its parsed number, or null if it is not numeric."""
    events = scan_table(spark, source, "chartevents").select(
        "subject_id", "itemid", "charttime", "value", col("value").alias("parsed_value")
    )
    return cleaning.coerce_numeric(events, ["parsed_value"])


def numeric_events_by_value(spark: SparkSession, source: str) -> DataFrame:
    """Return measurements whose ``value`` parses to ``valuenum``, regardless of formatting."""
    measurements = scan_table(spark, source, "chartevents")
    numeric = cleaning.filter_numeric_events(
        measurements, "value", "valuenum", match="value"
    )
    return numeric.select(*COHORT_KEYS, "itemid", "charttime", "valuenum", "valueuom")


def numeric_filter_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows each numeric filter keeps per measurement code, to help choose a filter."""
    tables = Source(spark, source)
    text, number = col("value"), col("valuenum")
    # Values are highly repetitive, so test each distinct one once. Ignore text with no valuenum.
    masked_text = when(number.isNotNull(), text).alias("value")
    # Grouping normalizes -0.0 to 0.0, so cast zeros to strings to preserve the sign.
    zero_text = when(number == 0, number.cast("string")).alias("zero")
    value_counts = (
        tables["chartevents"]
        .groupBy("itemid", "valuenum", masked_text, zero_text)
        .count()
    )
    value_counts = value_counts.withColumn(
        "valuenum", coalesce(col("zero").cast("double"), number)
    )
    filters = {
        "row_count": lit(True),
        "with_number": nan_to_null(number).isNotNull(),
        "kept_by_text": matches_float_repr(text, number),
        "kept_by_value": matches_numeric_value(text, number),
    }
    count_cols = (
        when(cond, col("count")).otherwise(0).alias(name)
        for name, cond in filters.items()
    )
    counts = (
        value_counts.select("itemid", *count_cols)
        .groupBy("itemid")
        .agg(*(F.sum(name).alias(name) for name in filters))
    )
    labelled = counts.join(
        tables["d_items"].select("itemid", "label"), "itemid", "left"
    )
    return labelled.select("itemid", "label", *counts.columns[1:])


def resolve_uncertain_labels(spark: SparkSession, source: str) -> DataFrame:
    """Convert all X-ray findings to 0/1 labels under each uncertainty policy."""
    findings = scan_table(spark, source, "cxr_findings")
    resolved = {
        policy: labels.resolve_uncertain_labels(findings, "study_id", FINDINGS, policy)
        for policy in labels.UNCERTAIN_POLICIES
    }
    return stack_tables(resolved, "policy").select("study_id", "policy", *FINDINGS)
