"""Jobs that select the cohort and report the effect of its inclusion criteria."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import accumulate, product
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    least,
    lit,
    when,
)

from wardset.clinical.extract import CohortExtract
from wardset.clinical.settings import DEFAULT_SETTINGS, Settings
from wardset.operators import cohort
from wardset.operators.cohort import CohortRules
from wardset.operators.joins import lookup_join, stack_tables
from wardset.operators.reports import explode_rows
from wardset.sources.saved import save_table
from wardset.sources.tables import Source
from wardset.sources.workspace import checkpoint_table


def select_cohort(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save the patients table: each eligible patient with an X-ray, and their first stay."""
    return save_table(
        CohortExtract(spark, source, settings).cut("patients"), output, "patients"
    )


def limit_cohort(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    limits: Sequence[int] = (50, -1, 0),
) -> DataFrame:
    """Return the cohort for each patient limit: a small sample, the default cap and no cap."""
    unlimited = replace(settings, cohort=replace(settings.cohort, patients_limit=0))
    patients = checkpoint_table(CohortExtract(spark, source, unlimited)["patients"])
    capped = {
        limit: cohort.limit_cohort(patients, "subject_id", limit) for limit in limits
    }
    return stack_tables(capped, "patients_limit")


def cohort_attrition(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the stays and patients remaining after each cohort rule, for a study flow diagram.

    The steps are: 0 all rows, 1 both keys present, 2 first stay, 3 age, 4 recorded length of stay,
    5 measured length of stay, 6 has an X-ray, 7 one stay per patient. All are counted in one pass.
    """
    tables = Source(spark, source)
    step_filters = list(
        accumulate(settings.cohort.stay_tests(), and_, initial=lit(True))
    )
    per_patient = (
        tables["icustay_detail"]
        .groupBy("subject_id")
        .agg(
            *(
                count_if(cond).alias(f"after_{step}")
                for step, cond in enumerate(step_filters)
            )
        )
    )
    imaged = (
        tables["cxr_metadata"].select("subject_id", lit(1).alias("imaged")).distinct()
    )

    stay_counts = [col(f"after_{step}") for step in range(len(step_filters))]
    stay_counts.append(stay_counts[-1] * coalesce("imaged", lit(0)))
    stay_counts.append(least(stay_counts[-1], lit(1)))
    return per_patient.join(imaged, "subject_id", "left").select(
        explode_rows(
            {
                "step": step,
                "row_count": coalesce(F.sum(stay_count), lit(0)),
                "patient_count": count_if(stay_count > 0),
            }
            for step, stay_count in enumerate(stay_counts)
        )
    )


def cohort_size_by_settings(
    spark: SparkSession,
    source: str,
    min_ages: Sequence[int] = (15, 18, 65),
    min_hours: Sequence[int] = (12, 24, 36),
    max_hours: Sequence[int] = (120, 240),
) -> DataFrame:
    """Count patients, studies and images for every combination of cohort rules.

    Each combination adds a column instead of duplicating rows, so it needs no extra shuffle.
    """
    tables = Source(spark, source)
    grid = dict(
        enumerate(
            CohortRules(*rules) for rules in product(min_ages, min_hours, max_hours)
        )
    )
    memberships = (
        tables["icustay_detail"]
        .groupBy("subject_id")
        .agg(
            *(
                bool_or(reduce(and_, grid[n].stay_tests())).alias(f"in_{n}")
                for n in grid
            )
        )
    )
    image_counts = tables["cxr_metadata"].groupBy("subject_id", "study_id").count()

    # Aggregate to one row per patient and one per study, with an image count for each cohort.
    is_study = grouping("subject_id") == 1
    totals = (
        lookup_join(image_counts, memberships, ["subject_id"], "inner")
        .groupingSets([["subject_id"], ["study_id"]], "subject_id", "study_id")
        .agg(
            is_study.alias("is_study"),
            *(
                F.sum(when(col(f"in_{n}"), col("count"))).alias(f"images_{n}")
                for n in grid
            ),
        )
    )

    def build_summary_row(n: int) -> dict:
        study_images = when(col("is_study"), col(f"images_{n}"))
        return {
            "min_age": grid[n].min_age,
            "min_hours": grid[n].min_hours,
            "max_hours": grid[n].max_hours,
            "patient_count": count(f"images_{n}") - count(study_images),
            "study_count": count(study_images),
            "image_count": coalesce(F.sum(study_images), lit(0)),
        }

    return totals.select(explode_rows(map(build_summary_row, grid)))
