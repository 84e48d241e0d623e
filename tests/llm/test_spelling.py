import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import array_repeat, col, explode, lit

from tests.compare import assert_rows
from tests.llm.prose import TEXT_SCHEMA, with_clashing_columns
from wardset.llm.spelling import (
    select_rarest_disjoint_ngrams,
    group_spelling_variants,
    split_words,
)


def is_spelling_neighbour(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_spelling_variants(
    counts: dict, min_length: int = 6, min_count: int = 5, factor: int = 5
) -> list:
    freqs = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {word: [] for word in freqs}
    for a, b in combinations(freqs, 2):
        if abs(len(a) - len(b)) < 2 and is_spelling_neighbour(a, b):
            neighbours[a].append(b)
            neighbours[b].append(a)
    top_neighbour = {
        word: min(others, key=lambda w: (-freqs[w], w))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: other
        for word, other in top_neighbour.items()
        if freqs[other] >= factor * freqs[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            freqs[w],
            len(neighbours[w]),
            freqs.get(parents.get(w)),
        )
        for w in freqs
    ]


@pytest.fixture(scope="module")
def occurrences(table):
    def build(counts: dict):
        counts_df = table("word string, n int", *counts.items())
        return counts_df.select(explode(array_repeat("word", "n")).alias("word"))

    return build


@pytest.mark.parametrize(
    "letters, bucket_words", [("ab", 2), ("abé𝄞ﬁ", 1_000), ("abcdefghij", 0)]
)
def test_variant_groups_match_brute_force(occurrences, letters, bucket_words):
    rng = random.Random(letters)
    words = ["aaaaaaaa", "abababab"]
    for _ in range(1_500):
        word = (
            rng.choice(words)
            if rng.random() < 0.9
            else "".join(rng.choices(letters, k=7))
        )
        pos = rng.randrange(len(word) + 1)
        words.append(
            word[:pos] + rng.choice(["", *letters]) + word[pos + rng.randrange(2) :]
        )
    counts = {word: rng.choice([1, 2, 2, 2, 4, 8, 16, 32, 64]) for word in words}
    thresholds = {"min_length": 4, "min_count": 2, "factor": 2}
    actual = group_spelling_variants(
        occurrences(counts), bucket_words=bucket_words, **thresholds
    )
    assert_rows(actual, reference_spelling_variants(counts, **thresholds))


def test_selects_rarest_disjoint_ngrams(table):
    rng = random.Random(0)
    ngram_lists = [
        [(pos, rng.random()) for pos in sorted(rng.sample(range(8), 5))]
        for _ in range(200)
    ]
    rows = [
        ([{"position": pos, "frequency": frequency} for pos, frequency in ngrams],)
        for ngrams in ngram_lists
    ]
    ngrams_df = table("grams array<struct<position: long, frequency: double>>", *rows)

    def select_rarest(ngrams: list, count: int) -> list:
        subsets = combinations(ngrams, count)
        disjoint = (
            subset
            for subset in subsets
            if all(b[0] - a[0] > 1 for a, b in pairwise(subset))
        )
        return list(
            min(disjoint, key=lambda subset: sum(frequency for _, frequency in subset))
        )

    columns = [col("grams")[i] for i in range(5)]
    actual = ngrams_df.select(
        select_rarest_disjoint_ngrams(columns[:3], 2),
        select_rarest_disjoint_ngrams(columns, 3),
    )
    assert_rows(
        actual,
        [
            (select_rarest(ngrams[:3], 2), select_rarest(ngrams, 3))
            for ngrams in ngram_lists
        ],
    )


def test_thresholds_ties_and_transitive_variants(occurrences, large_scale):
    long_word = "ab" * 5_000
    # The misspellings are intentional test data.
    counts = {
        "separate": 625,
        "seperate": 125,
        "seperat": 25,
        "seperal": 5,
        "sepreate": 5,
    }
    counts |= {"colour": 5, "colouz": 25, "coloué": 25, "color": 999, "colours": 4}
    counts |= {
        "almost": 24,
        "allmost": 5,
        long_word: 25,
        f"{long_word}a": 5,
        "": 9,
        None: 9,
    }
    expected = [
        ("separate", None, "separate", 625, 1, None),
        ("seperate", "separate", "separate", 125, 2, 625),
        ("seperat", "seperate", "separate", 25, 2, 125),
        ("seperal", "seperat", "separate", 5, 1, 25),
        ("sepreate", None, "sepreate", 5, 0, None),
        ("colour", "colouz", "colouz", 5, 2, 25),
        *((word, None, word, 25, 2, None) for word in ("colouz", "coloué")),
        *(
            (word, None, word, counts[word], 1, None)
            for word in ("almost", "allmost", long_word)
        ),
        (f"{long_word}a", long_word, long_word, 5, 1, 25),
    ]
    words = with_clashing_columns(occurrences(counts)).withColumn("n", lit("extra"))
    assert_rows(group_spelling_variants(words), expected)


def test_split_words_extracts_latin_runs_and_lowercases_only_ascii(table):
    rows = [
        (1, "ÉCOLE d'Été,A1b\nжук×"),
        (None, "Again"),
        (None, "Again"),
        (2, None),
        (3, "12 "),
    ]
    docs = with_clashing_columns(table(TEXT_SCHEMA, *rows)).withColumn("word", lit(0))
    expected = [(1, word) for word in ("École", "d", "Été", "a", "b", "×")] + [
        (None, "again")
    ] * 2
    assert_rows(split_words(docs).select("doc_id", "word"), expected)


def test_empty_table(table):
    actual = group_spelling_variants(split_words(table(TEXT_SCHEMA)))
    assert (
        actual.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and actual.isEmpty()
    )
