import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.prose import (
    SYLLABLES,
    TEXT_SCHEMA,
    collect_by_id,
    get_executed_plan,
    generate_prose,
    with_clashing_columns,
)
from wardset.llm.domains import predict_domain_posteriors, fit_domain_classifier
from wardset.llm.mixing import apply_mix, fit_sampling_rates, plan_mix
from wardset.llm.targets import choose_targets

DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, source string"
MEMBERSHIP_SCHEMA = "doc_id long, n_tokens long, posteriors array<double>"
SOURCES = ["north"] * 4 + ["south", "east"]


@pytest.fixture(scope="module")
def docs(table):
    return table(
        DOCUMENT_SCHEMA,
        *(
            (n, generate_prose(n, 50, SOURCES[n % 6]), SOURCES[n % 6])
            for n in range(1_800)
        ),
    )


@pytest.fixture(scope="module")
def classifier(table, docs):
    edge_cases = table(
        DOCUMENT_SCHEMA, (None, None, "north"), (1, "", "east"), (2, "unlabelled", None)
    )
    labelled = with_clashing_columns(docs.where("doc_id < 300").union(edge_cases))
    return fit_domain_classifier(labelled, "source", max_rows_per_domain=40)


def expected_tokens(rates) -> np.ndarray:
    return sum(
        row.rate * row.n_tokens * np.array(row.posteriors) for row in rates.collect()
    )


def test_sampled_mix_matches_target_weights(docs, classifier, large_scale):
    targets = {"weights": {"north": 1, "south": 2, "east": 1}, "total_tokens": 80_000}
    plan = plan_mix(docs.drop("source"), classifier, max_rate=4, **targets)
    sampled_counts = Counter(row.source for row in apply_mix(docs, plan).collect())
    assert dict(sampled_counts) == pytest.approx(
        {"north": 400, "south": 800, "east": 400}, rel=0.08
    )


def test_soft_memberships_meet_targets_in_expectation(table):
    rng = np.random.default_rng(0)
    rows = [
        (n, int(rng.integers(500)), rng.dirichlet([3, 1, 1]).tolist())
        for n in range(500)
    ]
    weights = {"a": 0.35, "b": 0.4, "c": 0.25}
    rates = fit_sampling_rates(
        table(MEMBERSHIP_SCHEMA, *rows), "abc", weights, total_tokens=40_000, max_rate=2
    )
    assert expected_tokens(rates) == pytest.approx([14_000, 16_000, 10_000], rel=0.01)
    actual = [row.rate for row in rates.collect()]
    assert min(actual) == 0 and max(actual) <= 2


def test_infeasible_targets_yield_least_squares_solution(table, caplog):
    memberships = table(MEMBERSHIP_SCHEMA, (1, 100, [1.0, 0.0]), (2, 100, [0.5, 0.5]))
    rates = fit_sampling_rates(
        memberships, "ab", {"b": 1, "unknown": 1}, total_tokens=60
    )
    # Only document 2 contributes to domain b; (50r)² / 150 + (50r - 60)² / 50 is minimized at r = 0.9.
    assert [collect_by_id(rates)[n].rate for n in (1, 2)] == pytest.approx(
        [0, 0.9], abs=0.01
    )
    assert "Targets missed" in caplog.text and "unknown" in caplog.text


def test_assigns_mixed_text_to_multiple_domains_without_python_udfs(table, classifier):
    mixed = table(TEXT_SCHEMA, (1, " ".join(SYLLABLES["south"] + SYLLABLES["east"])))
    posteriors = predict_domain_posteriors(mixed, classifier)
    east, north, south = posteriors.first().posteriors
    assert min(east, south) > 0.2 > north and east + north + south == pytest.approx(1)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(posteriors))


def test_edge_case_rows(table, classifier):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_prose(0, 9, "east")),
        (3, generate_prose(3)),
        (3, generate_prose(3)),
    ]
    docs = with_clashing_columns(
        table(TEXT_SCHEMA, *rows, (4, generate_prose(4, 100_000, "south")))
    )
    plan = plan_mix(
        docs, classifier, weights={"north": 1}, total_tokens=320, max_rate=2
    )
    actual = collect_by_id(plan)
    token_counts = {n: row.n_tokens for n, row in actual.items()}
    assert token_counts == {1: 0, 2: 0, None: 9, 3: 160, 4: 100_000}
    priors = {"north": 4 / 6, "south": 1 / 6, "east": 1 / 6}
    assert actual[1].posteriors == pytest.approx(priors, rel=0.02)
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert [row.doc_id for row in mixed.where("text != ''").collect()] == [3] * 4


def test_unlabelled_corpus_keeps_all_documents(table):
    docs = table(DOCUMENT_SCHEMA, (1, "some words", None), (2, None, None))
    plan = plan_mix(docs, fit_domain_classifier(docs, "source"))
    assert [(row.posteriors, row.copies) for row in plan.collect()] == [
        ({"unlabelled": 1}, 1)
    ] * 2


def test_empty_table(table, classifier):
    assert apply_mix(
        table(TEXT_SCHEMA), plan_mix(table(TEXT_SCHEMA), classifier)
    ).isEmpty()


def test_rare_labels_do_not_downsample_other_domains(table, docs, caplog):
    def collect_sampled_ids(df) -> set:
        plan = plan_mix(df, fit_domain_classifier(df, "source"))
        return {row.doc_id for row in plan.where("copies > 0").collect()}

    rare_label_docs = table(
        DOCUMENT_SCHEMA,
        (-1, "una breve frase scritta qui", "west"),
        (-2, generate_prose(-2), "NORTH"),
    )
    with caplog.at_level("INFO"):
        before = collect_sampled_ids(docs)
        after = collect_sampled_ids(docs.union(rare_label_docs))
    assert (
        len(before) > 1_300 and len(before ^ after) < 0.01 * len(before) and -1 in after
    )
    assert (
        "taken whole: ['NORTH', 'west']" in caplog.text
        and "% of the corpus" in caplog.text
    )


def test_balanced_corpus_is_not_downsampled(table):
    rows = [(n, 100 + n % 2, [0.9, 0.1] if n % 2 else [0.1, 0.9]) for n in range(100)]
    assert {
        row.rate
        for row in fit_sampling_rates(table(MEMBERSHIP_SCHEMA, *rows), "ab").collect()
    } == {1}


def test_keeps_scarce_domains_in_full_and_splits_remaining_budget():
    available_tokens = {"a": 6_000, "b": 1_000, "c": 10}
    weights = {"a": 2, "b": 1, "c": 1}
    for total, expected in (None, [2_000, 1_000, 10]), (910, [600, 300, 10]):
        targets = choose_targets(
            available_tokens, available_tokens, weights, total, 0.01
        )
        assert targets == (pytest.approx(dict(zip("abc", expected))), {"c"})


def test_targets_keep_at_least_half_of_corpus_with_long_tail_domains():
    available_tokens = {"main": 94_000} | {str(n): 20 for n in range(300)}
    targets = choose_targets(available_tokens, available_tokens, None, None, 0.01)
    assert targets.tokens == pytest.approx(available_tokens | {"main": 44_000})


def test_posteriors_over_hundreds_of_domains_match_brute_force(table):
    rng = np.random.default_rng(0)
    vocabulary = [f"w{n}" for n in range(30)]
    rows = [
        (n, " ".join(rng.choice(vocabulary, 6)), f"{n % 300:03}") for n in range(330)
    ]
    counts = np.zeros((300, len(vocabulary)))
    for _, text, domain in rows:
        np.add.at(
            counts[int(domain)], [vocabulary.index(word) for word in text.split()], 1
        )
    word_probs = (
        0.9 * counts / counts.sum(1, keepdims=True) + 0.1 * counts.sum(0) / counts.sum()
    )

    def expected_row(doc_id: int, text: str) -> tuple:
        words = text.split()
        likelihoods = word_probs[
            :, [vocabulary.index(w) for w in words if w in vocabulary]
        ].prod(axis=1)
        scores = counts.sum(axis=1) * likelihoods ** (1 / np.sqrt(len(words)))
        return doc_id, len(words), list(scores / scores.sum())

    docs = table(DOCUMENT_SCHEMA, *rows)
    texts = list(enumerate([rows[299][1], "w1 w1 new w2", "new"]))
    classifier = fit_domain_classifier(docs, "source")
    assert_rows(
        predict_domain_posteriors(table(TEXT_SCHEMA, *texts), classifier),
        [expected_row(*t) for t in texts],
    )
    assert plan_mix(docs, classifier, max_steps=3).count() == len(rows)


def test_rates_within_bounds_match_least_squares_solution(table):
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 99, 40)
    posteriors = rng.dirichlet([0.2] * 3, 40)
    available_tokens = tokens[:, None] * posteriors
    targets = available_tokens.sum(axis=0) * [0.4, 0.5, 0.6]
    # Gradient descent converges to the exact solution closest to the uniform initial rates.
    initial_rate = targets.sum() / tokens.sum()
    multipliers = np.linalg.solve(
        available_tokens.T @ posteriors,
        targets - initial_rate * available_tokens.sum(axis=0),
    )
    memberships = table(
        MEMBERSHIP_SCHEMA, *zip(range(40), tokens.tolist(), posteriors.tolist())
    )
    rates = collect_by_id(
        fit_sampling_rates(memberships, "abc", dict(zip("abc", targets)), targets.sum())
    )
    actual = [rates[n].rate for n in range(40)]
    assert actual == pytest.approx(initial_rate + posteriors @ multipliers, abs=0.003)
