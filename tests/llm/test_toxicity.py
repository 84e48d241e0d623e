import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.compare import values
from tests.llm.prose import (
    TEXT_SCHEMA,
    get_executed_plan,
    generate_prose,
    with_clashing_columns,
    words,
)
from wardset.llm.class_grams import evidence
from wardset.llm.toxicity import fit_toxicity_model, score_toxicity
from wardset.operators.bloom import BloomFilter

LABEL_SCHEMA = "doc_id long, toxic int"

# Invented words that stand in for insults.
INSULTS = ["grobnak", "Zurfling", "plagg"]


def generate_text(number: int) -> str:
    tokens = words(number, 40 + number % 100)
    rng = random.Random(number)
    for _ in range(len(tokens) // 20 if number % 5 == 0 else 0):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(table):
    rows = [(n, generate_text(n)) for n in range(300)] + [
        (None, "no id"),
        (301, None),
        (1, generate_text(1)),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(302)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
    ]
    docs = with_clashing_columns(table(TEXT_SCHEMA, *rows))
    return fit_toxicity_model(docs, with_clashing_columns(table(LABEL_SCHEMA, *labels)))


def bigrams(text: str) -> list[tuple]:
    tokens = ["", *text.split(), ""]
    return list(zip(tokens, tokens[1:]))


def kneser_ney_ratio(text: str, texts_by_class: list[list[str]]) -> float:
    """Return the mean bigram Kneser-Ney log-likelihood ratio, pooling both classes at the lowest order."""
    bigram_counts = [
        Counter(bigram for text in texts for bigram in bigrams(text))
        for texts in texts_by_class
    ]
    continuations = [Counter(word for _, word in counts) for counts in bigram_counts]
    pooled = Counter([*continuations[0], *continuations[1]])

    def interpolate(counts: Counter, word: str, backoff_prob: float) -> float:
        mass = max(counts[word] - 0.75, 0) + 0.75 * len(counts) * backoff_prob
        return mass / counts.total() if counts else backoff_prob

    def probability(label: int, context: str, word: str) -> float:
        pooled_prob = (pooled[word] or 1) / (pooled.total() + 1)
        next_counts = Counter(
            {b: n for (a, b), n in bigram_counts[label].items() if a == context}
        )
        return interpolate(
            next_counts, word, interpolate(continuations[label], word, pooled_prob)
        )

    return np.mean(
        [
            math.log(probability(1, *bigram) / probability(0, *bigram))
            for bigram in bigrams(text)
        ]
    )


class ReferenceTrigramModels:
    """Brute-force per-class trigram models with shrinkage, backed by dictionaries of all n-grams."""

    def __init__(self, texts_by_class: list[list[str]]):
        self.sizes = list(map(len, texts_by_class))
        self.texts = [
            Counter(g for text in texts for g in set(self.grams(text)))
            for texts in texts_by_class
        ]
        self.counts = [
            Counter(g for text in texts for g in self.grams(text))
            for texts in texts_by_class
        ]
        self.shared = Counter()
        self.own = Counter()
        self.totals = Counter()
        self.kept = Counter()
        for label, counts in enumerate(self.counts):
            for gram in sorted(counts, key=len, reverse=True):
                withheld_count = self.trust(gram) * (counts[gram] - 1)
                counts.subtract(
                    {gram[start:]: withheld_count for start in range(1, len(gram))}
                )
                self.shared[gram] += (counts[gram] - withheld_count) * (len(gram) == 1)
                self.own[label, gram] = self.trust(gram) * (counts[gram] - 0.75)
                self.kept[label, gram[:-1]] += self.own[label, gram]
                self.totals[label, gram[:-1]] += counts[gram]
        self.passed = self.shared.total()

    @staticmethod
    def longest(text: str) -> list[tuple]:
        tokens = ("<", *text.lower().split(), ">")
        return [tokens[max(end - 3, 0) : end] for end in range(2, len(tokens) + 1)]

    def grams(self, text: str) -> list[tuple]:
        return [
            gram[start:] for gram in self.longest(text) for start in range(len(gram))
        ]

    def evidence(self, gram: tuple, label: int) -> float:
        doc_freqs = self.texts[label][gram], self.texts[1 - label][gram]
        p_expected = (
            3 * self.sizes[label] / (3 * self.sizes[label] + self.sizes[1 - label])
        )
        g_stat = 2 * sum(
            n * math.log(n / sum(doc_freqs) / p)
            for n, p in zip(doc_freqs, (p_expected, 1 - p_expected))
            if n
        )
        return (
            g_stat
            if doc_freqs[0] > max(p_expected * sum(doc_freqs), 1) and g_stat > 5
            else 0
        )

    def trust(self, gram: tuple) -> float:
        subgram_scores = (
            max(self.evidence(gram[1:], c), self.evidence(gram[:-1], c)) for c in (0, 1)
        )
        gain = max(
            self.evidence(gram, label) - score - 5
            for label, score in enumerate(subgram_scores)
        )
        return 1 - math.exp(-max(gain, 0) / 2)

    def chance(self, label: int, gram: tuple) -> float:
        if len(gram) > 1:
            backoff_prob = self.chance(label, gram[1:])
        else:
            backoff_prob = (self.shared[gram] or 1) / (self.passed + 1)
        total = self.totals[label, gram[:-1]]
        retained_mass = self.kept[label, gram[:-1]]
        return (
            (self.own[label, gram] + (total - retained_mass) * backoff_prob) / total
            if total
            else backoff_prob
        )

    def ratio(self, text: str) -> float:
        return np.log(
            [self.chance(1, g) / self.chance(0, g) for g in self.longest(text)]
        ).mean()


def reordered(number: int) -> str:
    """Generate prose with synthetic phrases where only trigrams distinguish toxic from non-toxic text."""
    rng = random.Random(number)
    tokens = words(number, 30 + number % 60)
    last_words = ("lake", "hill") if number % 8 == 0 else ("hill", "lake")
    for phrase in (f"blue old {last_words[0]}", f"green old {last_words[1]}"):
        tokens.insert(rng.randrange(len(tokens)), phrase)
    return " ".join(tokens)


def mixed(number: int) -> str:
    bigram = "red stone" if number % 24 == 0 else "stone red"
    return f"{reordered(number)} {bigram} {INSULTS[number % 3] * (number % 16 == 0)}"


def fit_model(table, text_fn, num_docs: int):
    docs = table(
        f"{TEXT_SCHEMA}, toxic int",
        *((n, text_fn(n), int(n % 8 == 0)) for n in range(num_docs)),
    )
    return fit_toxicity_model(docs, docs)


@pytest.fixture(scope="module")
def plain() -> ReferenceTrigramModels:
    return ReferenceTrigramModels(
        [[mixed(n) for n in range(240) if (n % 8 == 0) == c] for c in (0, 1)]
    )


def test_model_without_shrinkage_matches_kneser_ney(table):
    texts_by_class = [["a b c a b", "b c d", "a"], ["a x b x", "x y a b"]]
    rows = [
        (text, label) for label, texts in enumerate(texts_by_class) for text in texts
    ]
    docs = table(
        f"{TEXT_SCHEMA}, toxic int", *((n, *row) for n, row in enumerate(rows))
    )
    model = fit_toxicity_model(docs, docs, order=2, min_evidence=-math.inf)
    texts = ["a b c", "x y", "d x unseen a", "unseen"]
    actual = score_toxicity(table(TEXT_SCHEMA, *enumerate(texts)), model).collect()
    expected = [kneser_ney_ratio(text, texts_by_class) for text in texts]
    assert [row.toxic_log_ratio for row in actual] == pytest.approx(expected)


@pytest.mark.parametrize("filters", ["sparse", "full"])
def test_log_ratios_match_brute_force_with_any_bloom_filter(
    table, plain, monkeypatch, filters
):
    if filters == "full":
        monkeypatch.setattr(
            BloomFilter, "tester", lambda _: lambda keys: np.ones(len(keys), bool)
        )
    texts = [*map(mixed, range(220, 260)), "plagg", "old lake unseen"]
    actual = score_toxicity(
        table(TEXT_SCHEMA, *enumerate(texts)), fit_model(table, mixed, 240)
    ).collect()
    assert [row.toxic_log_ratio for row in actual] == pytest.approx(
        list(map(plain.ratio, texts))
    )


def test_probabilities_sum_to_one_for_every_context(plain):
    tokens = [gram for gram in plain.shared if len(gram) == 1] + [("unseen",)]
    contexts = {
        context for (_, context), retained_mass in plain.kept.items() if retained_mass
    }
    assert {len(context) for context in contexts} == {0, 1, 2}
    for context, label in product([*contexts, ("never", "seen")], (0, 1)):
        probabilities = [plain.chance(label, context + token) for token in tokens]
        assert sum(probabilities) == pytest.approx(1) and min(probabilities) > 0


def test_learns_toxic_phrase_made_of_neutral_words(table):
    held_out_df = table(TEXT_SCHEMA, *((n, reordered(n)) for n in range(800, 1_600)))
    scored_rows = score_toxicity(
        held_out_df, fit_model(table, reordered, 800)
    ).collect()
    flagged_by_label = Counter(
        row.doc_id % 8 == 0 for row in scored_rows if row.toxic_score >= 0.3
    )
    assert flagged_by_label[True] >= 98 and flagged_by_label[False] <= 2


def test_single_document_gives_zero_evidence_even_for_rare_class():
    one_doc_score, two_doc_score = evidence(
        np.array([[0, 0], [1, 2]]), (100_000, 100), min_factor=3
    )
    assert one_doc_score == 0 and two_doc_score > 5


def test_model_too_large_to_broadcast_gives_same_scores(table, model, large_scale):
    edge_cases = [
        (1, None),
        (None, ""),
        (2, "?!"),
        (3, "plagg"),
        (3, "plagg"),
        (3, generate_prose(0, 20_000)),
    ]
    docs = with_clashing_columns(
        table(
            TEXT_SCHEMA, *edge_cases, *((n, generate_text(n)) for n in range(400, 440))
        )
    )
    broadcast_df = score_toxicity(docs, model)
    joined_df = score_toxicity(docs, model, max_broadcast_rows=0)
    assert joined_df.dtypes == broadcast_df.dtypes
    sorted_results = (
        df.orderBy("doc_id", "text").collect() for df in (broadcast_df, joined_df)
    )
    for expected, actual in zip(*sorted_results, strict=True):
        assert actual[:-2] == expected[:-2] and actual[-2:] == pytest.approx(
            expected[-2:]
        )


def test_detects_held_out_toxic_texts(table, model):
    scored_df = score_toxicity(
        table(TEXT_SCHEMA, *((n, generate_text(n)) for n in range(400, 700))), model
    )
    assert all(
        (row.toxic_score >= 0.3) == (row.doc_id % 5 == 0) for row in scored_df.collect()
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_scores_edge_case_rows(table, model):
    text_with_toxic_suffix = " ".join(
        [generate_prose(0, 50_000), *(generate_text(5 * n) for n in range(2_000))]
    )
    rows = [
        (1, None),
        (None, ""),
        (2, "?!"),
        (3, generate_text(5)),
        (3, generate_text(5).upper()),
        (4, text_with_toxic_suffix),
    ]
    docs = with_clashing_columns(table(TEXT_SCHEMA, *rows))
    scores = [row.toxic_score for row in score_toxicity(docs, model).collect()]
    assert scores[:3] == [0, 0, 0] and scores[3] == scores[4] > 0.3 and scores[5] > 0.3
    assert score_toxicity(table(TEXT_SCHEMA), model).isEmpty()


@pytest.mark.parametrize("labels, score", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_score_is_constant_with_fewer_than_two_classes(table, labels, score):
    docs = table(TEXT_SCHEMA, (1, "some words"), (2, "others"))
    model = fit_toxicity_model(docs, table(LABEL_SCHEMA, *labels))
    assert values(score_toxicity(docs, model), "toxic_score") == [score, score]


def test_identical_texts_with_conflicting_labels_get_neutral_score(table):
    docs = table(f"{TEXT_SCHEMA}, toxic int", (1, "same", 0), (2, "same", 1))
    scored_df = score_toxicity(docs, fit_toxicity_model(docs, docs))
    assert values(scored_df, "toxic_score") == pytest.approx([0.5, 0.5])
