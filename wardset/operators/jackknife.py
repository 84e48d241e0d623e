"""Leave-one-cluster-out jackknife standard errors for model comparisons.

Studies from the same patient are correlated, so they are treated as one observation. Instead of
recomputing a metric for each held-out cluster, the cluster's contribution is subtracted from the
total, which takes a single pass regardless of the number of clusters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sqrt, var_pop, when

from wardset.operators.binary_metrics import score_curve
from wardset.operators.joins import lookup_join
from wardset.session import run_jobs_concurrently
from wardset.sources.workspace import checkpoint_table

# Concordant pairs (positive scored above negative) per row at a given score. Ties count as half.
_CONCORDANT_PAIRS_PER_NEGATIVE = "running_positives - positives / 2"
_CONCORDANT_PAIRS_PER_POSITIVE = "total_negatives - running_negatives + negatives / 2"


def leave_one_out_roc_auc(
    df: DataFrame, label_col: str, score_col: str, cluster_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute ROC AUC per ``by`` group, with (``value``) and without (``value_without``) each cluster.

    The AUC is null if either class is missing. Rows with a null key or a null or NaN score are
    excluded. ``df`` is read twice. No group or cluster has to fit in a single task.
    """
    valid_df = df.dropna(subset=[*by, cluster_col])
    group_curve, cluster_curve = run_jobs_concurrently(
        df.sparkSession,
        lambda: score_curve(valid_df, label_col, score_col, by),
        lambda: score_curve(valid_df, label_col, score_col, [*by, cluster_col]),
    )
    pair_exprs = (
        f"{_CONCORDANT_PAIRS_PER_POSITIVE} AS _per_positive",
        f"{_CONCORDANT_PAIRS_PER_NEGATIVE} AS _per_negative",
    )
    points = lookup_join(
        cluster_curve,
        group_curve.selectExpr(*by, "threshold", *pair_exprs),
        [*by, "threshold"],
        "inner",
    )
    pairs_as_negative = "sum(negatives * _per_negative)"
    pairs_as_positive = "sum(positives * _per_positive)"
    pairs_within_cluster = f"sum(negatives * ({_CONCORDANT_PAIRS_PER_NEGATIVE}))"
    contributions = points.groupBy(*by, cluster_col).agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives")),
        expr(f"{pairs_as_negative} AS wins"),
        expr(
            f"{pairs_as_negative} + {pairs_as_positive} - {pairs_within_cluster} AS wins_lost"
        ),
    )
    remaining_pairs = "double(all_positives - positives) * (all_negatives - negatives)"
    return _with_totals(
        contributions, by, ["positives", "negatives", "wins"]
    ).selectExpr(
        *(*by, cluster_col),
        "try_divide(all_wins, double(all_positives) * all_negatives) AS value",
        f"try_divide(all_wins - wins_lost, {remaining_pairs}) AS value_without",
    )


def leave_one_out_mean(
    df: DataFrame, value_col: str, cluster_col: str, by: Sequence[str]
) -> DataFrame:
    """Like ``leave_one_out_roc_auc``, but for the mean of ``value_col``."""
    grouped = df.dropna(subset=[*by, cluster_col, value_col]).groupBy(*by, cluster_col)
    contributions = grouped.agg(
        F.sum(value_col).alias("amount"), count("*").alias("cases")
    )
    return _with_totals(contributions, by, ["amount", "cases"]).selectExpr(
        *(*by, cluster_col),
        "all_amount / all_cases AS value",
        "try_divide(all_amount - amount, all_cases - cases) AS value_without",
    )


def paired_difference(
    estimates: DataFrame, is_model_a: str, cluster_col: str, by: Sequence[str]
) -> DataFrame:
    """Compare two models' ``leave_one_out_*`` estimates, split by the predicate ``is_model_a``.

    For each ``by`` group, return the number of ``clusters``, ``value_a``, ``value_b``, their
    ``difference`` and its jackknife ``standard_error``. The standard error is null if any
    leave-one-out difference is undefined, for example when there is only one cluster.
    """
    paired = estimates.groupBy(*by, cluster_col).agg(
        *(
            expr(f"max({name}) FILTER (WHERE {condition}) AS {name}_{suffix}")
            for name in ("value", "value_without")
            for suffix, condition in (("a", is_model_a), ("b", f"NOT {is_model_a}"))
        )
    )
    leave_one_out_diff = col("value_without_a") - col("value_without_b")
    standard_error = sqrt((count("*") - 1) * var_pop(leave_one_out_diff))
    return paired.groupBy(*by).agg(
        count("*").alias("clusters"),
        *(F.max(name).alias(name) for name in ("value_a", "value_b")),
        expr("max(value_a - value_b) AS difference"),
        when(count(leave_one_out_diff) == count("*"), standard_error).alias(
            "standard_error"
        ),
    )


def _with_totals(
    df: DataFrame, by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add the group total ``all_X`` for each column X in ``value_cols``."""
    df = checkpoint_table(df)
    totals = df.groupBy(*by).agg(
        *(F.sum(name).alias(f"all_{name}") for name in value_cols)
    )
    return lookup_join(df, totals, by, "inner")
