"""Compute per-domain token targets for a data mix using water-filling.

Each domain is allocated the same number of tokens per unit of weight (the water level), capped at
its supply. Scarce domains are included in full, and their shortfall is redistributed to the others.
"""

import logging
from collections.abc import Mapping
from typing import NamedTuple

log = logging.getLogger(__name__)

DomainAmounts = Mapping[str, float]

# A domain's default weight is its size raised to this power, which upweights small domains.
SMOOTHING_EXPONENT = 0.7

# Default weights are a soft constraint, so they never drop more than half of the tokens.
MIN_DEFAULT_SHARE = 0.5

# A corpus is on target, and is kept in full, if no domain would lose more than this fraction.
TARGET_TOLERANCE = 0.01


class Targets(NamedTuple):
    """Target ``tokens`` per domain, and the ``scarce`` domains that cannot meet their weight."""

    tokens: DomainAmounts
    scarce: frozenset[str] = frozenset()


def choose_targets(
    supply: DomainAmounts,
    own_supply: DomainAmounts,
    weights: DomainAmounts | None,
    total: float | None,
    scarce_share: float,
) -> Targets:
    """Allocate a budget of ``total`` tokens across domains, given each domain's ``supply``.

    The budget defaults to the largest that satisfies all weights, ignoring the scarcest domains as
    long as they account for at most ``scarce_share`` of the tokens combined. Only a domain's
    ``own_supply`` is guaranteed, since the remainder is in other domains' documents and is
    downsampled with them.
    """
    supply = {domain: tokens for domain, tokens in supply.items() if tokens > 0}
    min_total = MIN_DEFAULT_SHARE * sum(supply.values()) if weights is None else 0
    if weights is None:
        weights = {
            domain: tokens**SMOOTHING_EXPONENT for domain, tokens in supply.items()
        }
    if missing_domains := set(weights) - set(supply):
        log.warning(
            "These domains have no tokens and are left out: %s", sorted(missing_domains)
        )
    weights = {domain: weights[domain] for domain in supply if weights.get(domain)}

    def allocate(limits: DomainAmounts) -> DomainAmounts:
        feasible_total = _max_feasible_total(limits, weights, scarce_share)
        return water_fill(limits, weights, max(feasible_total, min_total))

    if total is None:
        initial_targets = allocate(supply)
        min_sample_rate = min(
            (initial_targets.get(d, 0) / supply[d] for d in supply), default=1
        )
        if min_sample_rate >= 1 - TARGET_TOLERANCE:
            return Targets(supply)
        cross_domain_supply = {
            domain: supply[domain] - own_supply[domain] for domain in supply
        }
        tokens = allocate(
            {
                d: own_supply[d] + min_sample_rate * cross_domain_supply[d]
                for d in supply
            }
        )
    elif total <= sum(supply[domain] for domain in weights):
        tokens = water_fill(supply, weights, total)
    else:
        return Targets(
            {d: total * weight / sum(weights.values()) for d, weight in weights.items()}
        )
    level = max((tokens[domain] / weights[domain] for domain in weights), default=0)
    scarce = frozenset(
        d for d in weights if tokens[d] < (1 - 1e-9) * level * weights[d]
    )
    return Targets({**tokens, **{domain: supply[domain] for domain in scarce}}, scarce)


def water_fill(
    supply: DomainAmounts, weights: DomainAmounts, total: float
) -> dict[str, float]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any supply shortfall."""
    allocation = {}
    remaining_weight = sum(weights.values())
    for domain in _sort_by_scarcity(supply, weights):
        share = weights[domain] / max(remaining_weight, weights[domain])
        allocation[domain] = min(supply[domain], total * share)
        total = total - allocation[domain]
        remaining_weight = remaining_weight - weights[domain]
    return allocation


def _max_feasible_total(
    supply: DomainAmounts, weights: DomainAmounts, scarce_share: float
) -> float:
    scarce_budget, level = scarce_share * sum(supply[domain] for domain in weights), 0.0
    for domain in _sort_by_scarcity(supply, weights):
        scarce_budget, level = (
            scarce_budget - supply[domain],
            supply[domain] / weights[domain],
        )
        if scarce_budget < 0:
            break
    return sum(
        min(supply[domain], level * weight) for domain, weight in weights.items()
    )


def _sort_by_scarcity(supply: DomainAmounts, weights: DomainAmounts) -> list[str]:
    return sorted(weights, key=lambda domain: supply[domain] / weights[domain])
