"""Binary classification metrics for 0/1 labels.

Predictions are first counted per distinct score, so ties are aggregated before the shuffle.
``score_curve`` turns the counts into one point per threshold, and the four metrics are
aggregates over those points.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    isnan,
    least,
    lit,
    struct,
)

from wardset.operators.ranking import running_totals
from wardset.sources.workspace import checkpoint_table

# Only scores strictly above this predict the positive label.
DECISION_THRESHOLD = 0.5

_CLASSES = ("positives", "negatives")
_PAIR_COUNT_SQL = "double(sum(positives)) * sum(negatives)"
_POSITIVES_ABOVE = "running_positives - positives"
_NEGATIVES_ABOVE = "running_negatives - negatives"


def score_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``by`` group and distinct score, with the score as ``threshold``.

    ``positives`` and ``negatives`` count the rows at the threshold, ``running_*`` those at or
    above it and ``total_*`` those in the group. Rows with a null or NaN score are excluded.
    """
    grouped = _filter_valid_scores(df, score).groupBy(
        *by, col(score).alias("threshold")
    )
    counts = grouped.agg(*_class_counts(label))
    return running_totals(counts, by, [desc("threshold")], _CLASSES)


def roc_auc() -> Column:
    """Compute ROC AUC: the probability that a positive outranks a negative, counting ties as half."""
    return _safe_ratio(
        "sum(negatives * (running_positives - positives / 2))", _PAIR_COUNT_SQL
    )


def auprc() -> Column:
    """Compute the trapezoidal area under the precision-recall curve, starting at precision 1."""
    previous_precision = _precision(_POSITIVES_ABOVE, _NEGATIVES_ABOVE)
    precision = _precision("running_positives", "running_negatives")
    return _safe_ratio(
        f"sum(positives * ({previous_precision} + {precision}) / 2)", "sum(positives)"
    )


def accuracy(threshold: float = DECISION_THRESHOLD) -> Column:
    """Compute the fraction of correctly classified rows."""
    correct = f"if(threshold > {threshold}D, positives, negatives)"
    return _safe_ratio(f"sum({correct})", "sum(positives + negatives)")


def f1(threshold: float = DECISION_THRESHOLD) -> Column:
    """Compute ``2 TP / (2 TP + FP + FN)``, or null if there are no actual or predicted positives."""
    true_positives, false_positives = (
        f"sum(if(threshold > {threshold}D, {name}, 0))" for name in _CLASSES
    )
    return _safe_ratio(
        f"2 * {true_positives}",
        f"{true_positives} + {false_positives} + sum(positives)",
    )


def binary_metrics(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute row counts and exact ROC AUC, AUPRC, accuracy and F1 for each ``by`` group."""
    points = score_curve(df, label, score, by).groupBy(*by)
    return points.agg(
        *_count_and_auc_aggregates(), accuracy().alias("accuracy"), f1().alias("f1")
    )


def approx_curve_areas(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str],
    roc_error: float = 0.005,
    pr_error: float = 0.02,
    bins: int = 16_384,
) -> DataFrame:
    """Estimate ROC AUC and AUPRC per ``by`` group from a score histogram, within the given errors.

    Binning loses only the order within each bin, so the histogram also gives an error bound.
    Groups whose bound exceeds the allowed error fall back to the exact computation.
    """
    scored = _filter_valid_scores(df, score).withColumn("_by", struct(*by))
    bin_index = floor(greatest(least(col(score), lit(1.0)), lit(0.0)) * bins)
    histogram = scored.groupBy(*by, bin_index.alias("_slot")).agg(
        *_class_counts(label), (F.min(score) < F.max(score)).alias("_is_mixed")
    )
    desc_window = Window.partitionBy(*by).orderBy(col("_slot").desc())
    points = histogram.withColumns(
        {f"running_{name}": F.sum(name).over(desc_window) for name in _CLASSES}
    )
    exceeds_tolerance = (_roc_error_bound() > roc_error) | (
        _pr_error_bound() > pr_error
    )
    estimates = checkpoint_table(
        points.groupBy(*by).agg(
            *_count_and_auc_aggregates(),
            exceeds_tolerance.eqNullSafe(True).alias("_is_loose"),
        )
    )

    accepted_estimates = estimates.where(~col("_is_loose")).drop("_is_loose")
    fallback_groups = estimates.where("_is_loose").select(struct(*by).alias("_by"))
    if fallback_groups.isEmpty():
        return accepted_estimates
    exact_curve = score_curve(
        scored.join(fallback_groups, "_by", "left_semi"), label, score, by
    )
    return accepted_estimates.unionByName(
        exact_curve.groupBy(*by).agg(*_count_and_auc_aggregates())
    )


def _filter_valid_scores(df: DataFrame, score: str) -> DataFrame:
    return df.where(col(score).isNotNull() & ~isnan(score))


def _class_counts(label: str) -> list[Column]:
    return [
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) != 1).alias("negatives"),
    ]


def _count_and_auc_aggregates() -> list[Column]:
    return [
        expr("coalesce(sum(positives + negatives), 0) AS row_count"),
        expr("coalesce(sum(positives), 0) AS positive_count"),
        roc_auc().alias("roc_auc"),
        auprc().alias("auprc"),
    ]


def _roc_error_bound() -> Column:
    """Return half the fraction of (positive, negative) pairs that binning may turn into ties."""
    return _safe_ratio(
        "sum(positives / 2 * negatives) FILTER (WHERE _is_mixed)", _PAIR_COUNT_SQL
    )


def _pr_error_bound() -> Column:
    """Return the area between best-case and worst-case precision over bins with mixed scores."""
    best = _precision("running_positives", _NEGATIVES_ABOVE)
    worst = _precision(_POSITIVES_ABOVE, "running_negatives")
    return _safe_ratio(
        f"sum(positives * ({best} - {worst})) FILTER (WHERE _is_mixed)",
        "sum(positives)",
    )


def _precision(true_positives: str, false_positives: str) -> str:
    return f"coalesce(try_divide({true_positives}, {true_positives} + {false_positives}), 1)"


def _safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two aggregates over the curve points, returning null if the denominator is zero."""
    return expr(f"try_divide({numerator}, {denominator})")
