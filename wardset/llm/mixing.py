"""Resample a corpus to target domain weights when documents may belong to multiple domains.

A classifier assigns each document a posterior over the domains. Per-document sampling rates are
then fitted so that the expected token count of each domain meets its target. All steps are
DataFrame expressions, and only per-domain totals are collected to the driver.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    zip_with,
)

from wardset.functions.columns import named
from wardset.llm.domains import DomainClassifier, predict_domain_posteriors
from wardset.llm.frames import broadcast_if_small, unique_column_name, unit_hash
from wardset.llm.targets import choose_targets
from wardset.sources.workspace import checkpoint_table, scratch_tables

log = logging.getLogger(__name__)

_CHECKPOINT_INTERVAL = 10


def fit_sampling_rates(
    memberships: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float] | None = None,
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    scarce_share: float = 0.01,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> DataFrame:
    """Add a sampling ``rate`` in [0, ``max_rate``] to the output of ``predict_domain_posteriors``.

    A domain's expected token count is ``sum(rate * n_tokens * posterior)``. Its target is its share
    of ``weights`` times ``total_tokens``. A domain with too few tokens is kept in full, with a
    warning, and the remainder is split among the others. The total defaults to the largest value at
    which the domains that fall short hold at most ``scarce_share`` of all tokens, so a spurious
    label does not shrink the other domains and a corpus already on target is kept in full; see
    ``choose_targets``. Domains missing from ``weights`` get a target of 0, and domains with no
    tokens are excluded.

    Accelerated projected gradient descent minimises the squared residuals, each divided by its
    domain's size. Each step is one Spark aggregation, and the rates stay on the executors. The fit
    converges when no residual exceeds ``tolerance`` times its domain's size. If the targets cannot
    be met, the closest fit found is returned with a warning. The fraction of tokens retained is
    logged.
    """
    if max_rate <= 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("max_rate must be positive, and no weight may be negative")
    with scratch_tables(memberships.sparkSession) as save:
        state = save(memberships.toDF("id", "n_tokens", "posteriors"))
        sizes, argmax_sizes = _sum_tokens_by_domain(
            state, len(domains), "1", "int(posterior = likeliest)"
        )
        capacities = (
            {d: max_rate * n for d, n in zip(domains, tokens)}
            for tokens in (sizes, argmax_sizes)
        )
        targets_by_domain, scarce_domains = choose_targets(
            *capacities, weights, total_tokens, scarce_share
        )
        targets = [targets_by_domain.get(domain, 0) for domain in domains]
        initial_rate = min(max_rate, sum(targets) / sum(sizes) if any(sizes) else 1.0)
        state = state.withColumns(
            {"rate": lit(float(initial_rate)), "before": lit(float(initial_rate))}
        )

        def compute_residuals(totals: Sequence[float]) -> list[float]:
            return [
                (total - target) / (size or 1)
                for total, target, size in zip(totals, targets, sizes)
            ]

        def loss(residuals: Sequence[float]) -> float:
            return sum(size * residual**2 for size, residual in zip(sizes, residuals))

        def find_unconverged(
            residuals: Sequence[float], prev_residuals: Sequence[float]
        ) -> dict[str, float]:
            """Return the residuals of domains that have not converged.

            Part of a scarce domain is downsampled with other domains, so its residual only has to
            stabilise.
            """
            rows = zip(domains, residuals, prev_residuals)
            return {
                d: curr
                for d, curr, prev in rows
                if abs(curr - prev * (d in scarce_domains)) > tolerance
            }

        totals = [initial_rate * size for size in sizes]
        residuals, prev_residuals, momentum_steps = (
            compute_residuals(totals),
            [0.0] * len(domains),
            0,
        )
        for step in range(1, max_steps + 1):
            if not find_unconverged(residuals, prev_residuals):
                break
            state = _projected_gradient_step(
                state,
                residuals,
                prev_residuals,
                momentum_steps / (momentum_steps + 3),
                max_rate,
            )
            state = save(state) if step % _CHECKPOINT_INTERVAL == 0 else state
            [totals] = _sum_tokens_by_domain(state, len(domains), "rate")
            prev_residuals, residuals = residuals, compute_residuals(totals)
            improved = loss(residuals) < (1 - tolerance**2) * loss(prev_residuals)
            if not improved and not momentum_steps:
                break
            momentum_steps = momentum_steps + 1 if improved else 0
        if scarce_domains:
            log.warning(
                "Too scarce for their weights, and taken whole: %s",
                sorted(scarce_domains),
            )
        if missed_targets := find_unconverged(residuals, residuals):
            log.warning("Targets missed, in shares of each domain: %s", missed_targets)
        log.info(
            "The mix has %.1f%% of the corpus's tokens",
            100 * sum(totals) / (sum(sizes) or 1),
        )
        return checkpoint_table(state.drop("before")).toDF(*memberships.columns, "rate")


def plan_mix(
    docs: DataFrame,
    classifier: DomainClassifier,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
    **fit_kwargs,
) -> DataFrame:
    """Build a sampling plan with ``n_tokens``, domain ``posteriors``, ``rate`` and ``copies`` per ID.

    ``fit_kwargs`` are passed to ``fit_sampling_rates``. ``copies`` is the rate, stochastically
    rounded using a hash of the ID and ``seed``, so it is unbiased and reproducible. A text with no
    words contributes no tokens and is sampled like an average document. Rows with the same ID,
    including null, are treated as one document.
    """
    memberships = predict_domain_posteriors(docs, classifier, id_col, text_col)
    rates = fit_sampling_rates(memberships, classifier.domains, **fit_kwargs)
    return rates.withColumns(
        {
            "posteriors": map_from_arrays(lit(list(classifier.domains)), "posteriors"),
            "copies": floor(col("rate") + unit_hash(named(id_col), lit(seed))).cast(
                "int"
            ),
        }
    )


def apply_mix(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Emit each row ``copies`` times as set by ``plan_mix``, or once if its ID is not in the plan."""
    key_col = unique_column_name()
    copies_col = unique_column_name()
    exploded_col = unique_column_name()
    copy_counts = (
        plan.where("copies != 1")
        .select(named(id_col), "copies")
        .toDF(key_col, copies_col)
    )
    return (
        docs.join(
            broadcast_if_small(copy_counts),
            named(id_col).eqNullSafe(col(key_col)),
            "left",
        )
        .withColumn(
            exploded_col, explode(array_repeat(lit(0), coalesce(copies_col, lit(1))))
        )
        .drop(key_col, copies_col, exploded_col)
    )


def _sum_tokens_by_domain(
    state: DataFrame, n_domains: int, *factors: str
) -> list[list[float]]:
    """Compute ``sum(factor * n_tokens * posterior)`` by domain for each SQL factor expression."""
    df = state.withColumn("likeliest", array_max("posteriors"))
    df = df.select("*", posexplode("posteriors").alias("domain", "posterior"))
    sum_exprs = (expr(f"sum({factor} * n_tokens * posterior)") for factor in factors)
    totals_by_domain = {
        domain: totals
        for domain, *totals in df.groupBy("domain").agg(*sum_exprs).collect()
    }
    return [
        *map(
            list,
            zip(
                *(
                    totals_by_domain.get(d, [0.0] * len(factors))
                    for d in range(n_domains)
                )
            ),
        )
    ]


def _projected_gradient_step(
    state: DataFrame,
    residuals: list[float],
    prev_residuals: list[float],
    momentum: float,
    max_rate: float,
) -> DataFrame:
    """Update the rates with one projected gradient step from the Nesterov lookahead point.

    When divided by the document's token count, the gradient is the posterior mean of the relative
    residuals. The curvature is then at most 1, so a step size of 1 is always safe.
    """
    lookahead_residuals = lit(
        [
            float(curr + momentum * (curr - prev))
            for curr, prev in zip(residuals, prev_residuals)
        ]
    )
    terms = zip_with(
        "posteriors",
        lookahead_residuals,
        lambda posterior, residual: posterior * residual,
    )
    gradient = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    lookahead_rate = col("rate") + momentum * (col("rate") - col("before"))
    rate = least(greatest(lookahead_rate - gradient, lit(0.0)), lit(float(max_rate)))
    return state.withColumns({"rate": rate, "before": col("rate")})
