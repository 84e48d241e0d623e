"""Select a patient cohort and filter other tables to it."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardset.functions.times import to_seconds
from wardset.operators.cleaning import standardize_names
from wardset.operators.groups import latest_per_entity
from wardset.operators.joins import filter_by_known_keys, lookup_join, semi_join
from wardset.operators.ranking import dense_index

COHORT_KEYS = ("subject_id", "hadm_id", "stay_id")

# Maximum number of patients when the limit is -1.
DEFAULT_PATIENTS_LIMIT = 20_000


@dataclass(frozen=True)
class CohortRules:
    """Cohort inclusion criteria. ``patients_limit`` is 0 for no limit and -1 for the default."""

    min_age: int = 15
    min_hours: int = 36
    max_hours: int = 240
    patients_limit: int = 0

    def stay_tests(self) -> list[Column]:
        """Return the conditions that a stay details row must satisfy, in reporting order."""
        return [
            *_eligibility_conditions(self.min_age, self.min_hours),
            _is_duration_between(
                "icu_intime", "icu_outtime", self.min_hours, self.max_hours
            ),
        ]


def filter_eligible(stays: DataFrame, min_age: int, min_hours: int) -> DataFrame:
    """Keep first stays of first admissions with non-null keys that meet the age and length minimums."""
    return stays.where(reduce(and_, _eligibility_conditions(min_age, min_hours)))


def filter_duration(
    df: DataFrame, start: str, end: str, min_hours: int, max_hours: int
) -> DataFrame:
    """Rows that last strictly between the bounds, with both times cut to whole seconds."""
    return df.where(_is_duration_between(start, end, min_hours, max_hours))


def project_cohort(stays: DataFrame) -> DataFrame:
    """Select the cohort keys and demographics, with age rounded to whole years."""
    return stays.select(
        *COHORT_KEYS, "gender", F.round("admission_age").alias("age"), "race"
    )


def limit_cohort(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Keep the rows with the ``limit`` smallest distinct values of ``key``.

    A limit of -1 uses ``DEFAULT_PATIENTS_LIMIT``; any other limit below 1 keeps all rows.
    """
    limit = DEFAULT_PATIENTS_LIMIT if limit == -1 else limit
    if limit < 1:
        return df
    smallest_keys = dense_index(df, key).where(col("node_index") < limit)
    return lookup_join(df, smallest_keys, [key], "left_semi")


def select_cohort(stays: DataFrame, images: DataFrame, rules: CohortRules) -> DataFrame:
    """Select one eligible stay for each patient with an image, regardless of when it was taken."""
    eligible = filter_eligible(stays, rules.min_age, rules.min_hours)
    eligible = filter_duration(
        eligible, "icu_intime", "icu_outtime", rules.min_hours, rules.max_hours
    )
    tiebreakers = ["stay_id", "hadm_id", "admission_age", "gender", "race"]
    candidates = eligible.select("subject_id", "icustay_seq", *tiebreakers)
    selected_stays = latest_per_entity(
        candidates, "subject_id", "icustay_seq", tiebreakers
    )
    cohort = semi_join(project_cohort(selected_stays), images, "subject_id")
    return limit_cohort(cohort, "subject_id", rules.patients_limit)


def scope_to_cohort(
    df: DataFrame, cohort: DataFrame, keys: Sequence[str] = COHORT_KEYS, **options
) -> DataFrame:
    """Keep the rows whose value for each of the ``keys`` present in ``df`` occurs in ``cohort``.

    Key columns are resolved case-insensitively and checked independently, so a row that mixes the
    keys of two cohort members is kept. ``options`` are passed to ``filter_by_known_keys``.
    """
    df = standardize_names(df, keys)
    return filter_by_known_keys(
        df, {key: cohort.select(key) for key in keys if key in df.columns}, **options
    )


def enrich_stays(
    stays: DataFrame, details: DataFrame, on: str, column: str
) -> DataFrame:
    """Add ``column`` to ``stays`` by an inner join to the detail rows where it is not null."""
    non_null_details = details.select(on, column).where(col(column).isNotNull())
    return lookup_join(stays, non_null_details, [on], "inner")


def _eligibility_conditions(min_age: int, min_hours: int) -> list[Column]:
    # Spark treats NaN as greater than any number, so it must be excluded explicitly.
    return [
        expr("hadm_id IS NOT NULL AND stay_id IS NOT NULL"),
        expr("hospstay_seq = 1 AND icustay_seq = 1"),
        expr(f"admission_age >= {float(min_age)}D AND NOT isnan(admission_age)"),
        expr(f"los_icu >= {min_hours / 24}D AND NOT isnan(los_icu)"),
    ]


def _is_duration_between(
    start: str, end: str, min_hours: int, max_hours: int
) -> Column:
    seconds = to_seconds(col(end)) - to_seconds(col(start))
    return (seconds > min_hours * 3600) & (seconds < max_hours * 3600)
