"""Jobs for exploring and profiling the raw tables before a build."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, theta_sketch_agg, theta_sketch_estimate

from wardset.clinical.schema import KEY_OWNERS, SOURCE_TABLES
from wardset.operators import groups
from wardset.operators.cleaning import coerce_timestamps, normalize_types
from wardset.operators.cohort import COHORT_KEYS
from wardset.operators.joins import stack_tables
from wardset.operators.profiling import profile_table
from wardset.operators.reports import explode_rows
from wardset.sources.sql import run_sql
from wardset.sources.tables import Source, scan_table

# Default query: elevated pressure and temperature readings within a date range.
HIGH_READINGS = """
    SELECT subject_id, caregiver_id, itemid, charttime, valuenum, valueuom, warning
    FROM {chartevents}
    WHERE array_contains(:units, valueuom)
      AND charttime >= :since AND charttime < :until
      AND valuenum >= :min_value AND NOT isnan(valuenum)
"""
HIGH_READINGS_PARAMETERS = {
    # The last unit mimics SQL injection. It matches nothing because parameters are bound as values.
    "units": ["mmHg", "°C", "x' OR '1'='1"],
    "since": datetime(2152, 1, 1),
    "until": datetime(2158, 1, 1),
    "min_value": 37.5,
}

# A theta sketch retains 2^14 hashes: exact up to that many keys, with 0.8% standard error beyond.
_SKETCH_BITS = 14


def scan_sources(
    spark: SparkSession, source: str, names: Sequence[str] = SOURCE_TABLES
) -> DataFrame:
    """Profile each raw table: its columns, row count, event-time column and time range."""
    tables = Source(spark, source)
    profiles = stack_tables(
        {name: profile_table(tables[name]) for name in names}, "table_name"
    )
    return profiles.drop("primary_key", "foreign_keys")


def parameterized_query(
    spark: SparkSession,
    source: str,
    text: str = HIGH_READINGS,
    parameters: Mapping[str, object] = HIGH_READINGS_PARAMETERS,
) -> DataFrame:
    """Query the raw tables with ``run_sql``, then normalize the result's types and timestamps."""
    result = run_sql(Source(spark, source), text, parameters)
    return coerce_timestamps(normalize_types(result, keys=KEY_OWNERS))


def distinct_keys(
    spark: SparkSession, source: str, table: str = "chartevents"
) -> DataFrame:
    """Return the distinct patient, admission and stay IDs in a table."""
    df = scan_table(spark, source, table)
    values_by_key = {
        key: groups.distinct_keys(df, key).toDF("key_value") for key in COHORT_KEYS
    }
    return stack_tables(values_by_key, "key_name")


def approx_distinct_keys(
    spark: SparkSession,
    source: str,
    names: Sequence[str] = ("procedureevents", "chartevents"),
) -> DataFrame:
    """Estimate distinct key counts for the event tables in one pass, shuffling only sketches."""
    tables = Source(spark, source)
    estimates = explode_rows(
        {
            "key_name": key,
            "filled_rows": count(key),
            "distinct_estimate": theta_sketch_estimate(
                theta_sketch_agg(key, _SKETCH_BITS)
            ),
        }
        for key in (*COHORT_KEYS, "itemid")
    )
    return stack_tables(
        {name: tables[name].select(estimates) for name in names}, "table_name"
    )
