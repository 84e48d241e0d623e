"""Helpers for building label tables."""

import warnings
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from wardset.functions.numbers import nan_to_null
from wardset.operators.joins import lookup_join, semi_join

UncertainPolicy = Literal["ones", "zeros"]

# Findings are coded 1 for present, 0 for absent and -1 for uncertain.
UNCERTAIN = -1.0
UNCERTAIN_POLICIES = {"ones": 1.0, "zeros": 0.0}

MAX_INLINE_CODES = 100


def resolved_label(finding: str, policy: UncertainPolicy = "ones") -> Column:
    """Map an uncertain finding according to ``policy``, and a missing (not mentioned) one to 0."""
    value = coalesce(nan_to_null(col(finding)), lit(0.0))
    return when(value == UNCERTAIN, UNCERTAIN_POLICIES[policy]).otherwise(value)


def is_positive(finding: str, policy: UncertainPolicy = "ones") -> Column:
    """Return whether a finding is positive under ``policy``. The result is never null."""
    return resolved_label(finding, policy) == 1


def resolve_uncertain_labels(
    df: DataFrame, key: str, findings: Sequence[str], policy: UncertainPolicy = "ones"
) -> DataFrame:
    """Select ``key`` and convert the ``findings`` columns to binary labels."""
    return df.select(
        key, *(resolved_label(name, policy).alias(name) for name in findings)
    )


def align_labels(anchors: DataFrame, labels: DataFrame, on: str) -> DataFrame:
    """Inner join ``labels`` to ``anchors``. Anchor columns take precedence on name conflicts."""
    label_cols = [name for name in labels.columns if name not in anchors.columns]
    return lookup_join(labels.select(on, *label_cols), anchors, [on], "inner")


def filter_by_code_label(
    events: DataFrame, dictionary: DataFrame, code_col: str, labels: Sequence[str]
) -> DataFrame:
    """Keep the events whose code has a dictionary label that exactly matches one of ``labels``.

    Warns if no code matches. Up to ``MAX_INLINE_CODES`` codes are inlined as an IN filter, which is
    pushed down to the scan below any join in ``events``. Larger sets use a semi-join.
    """
    matching_codes = dictionary.where(col("label").isin(list(labels))).select(code_col)
    codes = [row[code_col] for row in matching_codes.take(MAX_INLINE_CODES + 1)]
    if not codes:
        warnings.warn(
            f"The dictionary has none of the labels {list(labels)}", stacklevel=2
        )
    if len(codes) > MAX_INLINE_CODES:
        return semi_join(events, matching_codes, code_col)
    return events.where(col(code_col).isin(codes))


def collect_targets(
    pairs: DataFrame, keys: Sequence[str], target_col: str, weight: str | None = None
) -> DataFrame:
    """Collect ``target_col`` into a sorted array per ``keys``, repeating pairs ``weight`` times.

    Pairs are pre-aggregated by value, so each group's shuffle size and memory usage are bounded by
    the number of distinct targets. Duplicates are expanded only in the final result.
    """
    repeat_count = F.sum(weight) if weight else count("*")
    counts = pairs.groupBy(*keys, target_col).agg(
        repeat_count.cast("int").alias("copies")
    )
    runs = sort_array(collect_list(struct(target_col, "copies")))
    expanded = transform(runs, lambda run: array_repeat(run[target_col], run.copies))
    return counts.groupBy(*keys).agg(flatten(expanded).alias(target_col))


def collect_distinct_targets(
    pairs: DataFrame, keys: Sequence[str], target_col: str
) -> DataFrame:
    """Collect distinct targets into a sorted array per ``keys``, bounded by the dictionary size."""
    return pairs.groupBy(*keys).agg(
        sort_array(collect_set(target_col)).alias(target_col)
    )


def prevalence_percent(positives: Column, total: Column) -> Column:
    """Return the percentage of positives, or null if ``total`` is zero."""
    return try_divide(100.0 * positives, total).alias("prevalence_percent")


def label_prevalence(
    df: DataFrame, target_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, positive count and prevalence, overall or per ``by`` group."""
    total = count("*")
    positives = count_if(col(target_col) == 1)
    return df.groupBy(*by).agg(
        total.alias("total_samples"),
        positives.alias("positive_samples"),
        prevalence_percent(positives, total),
    )
