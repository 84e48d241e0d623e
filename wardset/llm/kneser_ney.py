"""Interpolated Kneser-Ney models for two classes with shared backoff counts, as Spark tables.

In standard Kneser-Ney, an n-gram keeps its discounted count and contributes a continuation count of
1 to its suffix. Here that applies only to the fraction of its count given by ``trust``; the rest
propagates to the suffix unchanged. Counts propagated from unigrams are pooled across both classes
into a shared lowest-order distribution. With ``trust`` 1 everywhere this is the standard model, and
with ``trust`` 0 everywhere the two class models are identical. N-grams with zero ``trust`` can be
pruned, as in Siivola et al., "On Growing and Pruning Kneser-Ney Smoothed N-Gram Models" (2007).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, ln

from wardset.operators.joins import lookup_join, union_all
from wardset.sources.workspace import SaveFn

CLASSES = ("ordinary", "toxic")

DISCOUNT = 0.75


def estimate_ngram_models(ngrams: DataFrame, order: int, save: SaveFn) -> DataFrame:
    """Estimate smoothed n-gram probabilities and backoff weights for both classes.

    ``ngrams`` must be materialised and contain all n-grams with positive ``trust`` and all their
    suffixes. Each row has the n-gram's ``length``, the ``gram``, ``context`` and ``suffix`` keys,
    and for each class X the n-gram count ``seen_X`` and the context count ``context_X``.

    The result has ``chance_X`` (the probability of the last token given the context), ``lower_X``
    (the same probability at the next lower order) and ``backoff_X`` (the context's backoff weight,
    applied to the lower-order probability of any token).
    """
    counts_by_order = []
    for length in range(order, 0, -1):
        order_df = ngrams.where(col("length") == length)
        if counts_by_order:
            higher_order = counts_by_order[-1].groupBy(col("suffix").alias("gram"))
            order_df = lookup_join(
                order_df,
                higher_order.agg(*_per_class_exprs("sum(held_X) AS above_X")),
                ["gram"],
            )
        else:
            order_df = order_df.select("*", *_per_class_exprs("0D AS above_X"))
        adjusted_count = "seen_X - zeroifnull(above_X)"
        discounted_counts = _per_class_exprs(
            f"trust * greatest({adjusted_count} - {DISCOUNT}D, 0) AS own_X"
        )
        retained_counts = _per_class_exprs(
            f"zeroifnull(above_X) + trust * greatest({adjusted_count} - 1, 0) AS held_X"
        )
        counts_by_order.append(
            order_df.select("*", *discounted_counts, *retained_counts)
        )

    counts = save(union_all(counts_by_order))
    context_totals = counts.groupBy("context").agg(
        *_per_class_exprs("max(context_X) - zeroifnull(sum(above_X)) AS total_X"),
        *_per_class_exprs("sum(own_X) AS all_own_X"),
        expr(
            "max(context_ordinary + context_toxic) - sum(held_ordinary + held_toxic) AS passed"
        ),
    )
    # A context unseen in a class gets a backoff weight of 1.
    backoffs = _per_class_exprs(
        "1 - zeroifnull(try_divide(all_own_X, total_X)) AS backoff_X"
    )
    counts = save(
        lookup_join(counts, context_totals, ["context"], "inner").select("*", *backoffs)
    )

    probs_by_order = []
    for length in range(1, order + 1):
        order_df = counts.where(col("length") == length)
        if probs_by_order:
            lower_order = probs_by_order[-1].select(
                expr("gram AS suffix"), *_per_class_exprs("chance_X AS lower_X")
            )
            order_df = lookup_join(order_df, lower_order, ["suffix"], "inner")
        else:
            # Reserve one count for all out-of-vocabulary words.
            pooled_prob = "(seen_ordinary + seen_toxic - held_ordinary - held_toxic) / (passed + 1)"
            order_df = order_df.select(
                "*", *_per_class_exprs(f"{pooled_prob} AS lower_X")
            )
        probs = _per_class_exprs(
            "zeroifnull(try_divide(own_X, total_X)) + backoff_X * lower_X AS chance_X"
        )
        model_cols = (
            *_per_class_exprs("lower_X"),
            *_per_class_exprs("backoff_X"),
            *probs,
        )
        probs_by_order.append(order_df.select("gram", "context", "trust", *model_cols))
    return union_all(probs_by_order)


def compute_ngram_weights(models: DataFrame) -> DataFrame:
    """Convert the output of ``estimate_ngram_models`` to a log-ratio ``weight`` per ``gram``.

    A text's toxic-to-ordinary log-likelihood ratio is the sum of its n-gram weights, so scoring
    needs no recursion. An n-gram used as a context contributes the log-ratio of its backoff
    weights. With positive ``trust``, it also contributes the gain of its own probabilities over
    backing off. The shared lowest-order distribution cancels out.
    """

    def log_ratio(prefix: str) -> Column:
        return ln(col(f"{prefix}_toxic") / col(f"{prefix}_ordinary"))

    trusted = models.where("trust > 0")
    gain = log_ratio("chance") - log_ratio("backoff") - log_ratio("lower")
    context_weights = trusted.groupBy("context").agg(F.min(log_ratio("backoff")))
    contributions = trusted.select("gram", gain.alias("weight")).union(context_weights)
    return contributions.groupBy("gram").agg(F.sum("weight").alias("weight"))


def _per_class_exprs(template: str) -> list[Column]:
    """Expand a SQL template into one column per class, replacing ``_X`` with the class suffix."""
    return [expr(template.replace("_X", f"_{name}")) for name in CLASSES]
