import math
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.prose import (
    SYLLABLES,
    TEXT_SCHEMA,
    get_executed_plan,
    generate_prose,
    with_clashing_columns,
)
from wardset.llm.language import fit_language_model, identify_language

LABELLED_SCHEMA = "text string, lang string"
LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def model(table):
    rows = [
        (generate_prose(n, 5 + n % 60, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(300)
    ]
    rows += [
        (None, "north"),
        ("", "south"),
        ("123", "digits"),
        (generate_prose(0), None),
        *rows[:1] * 100,
    ]
    docs = with_clashing_columns(table(LABELLED_SCHEMA, *rows))
    return fit_language_model(docs, max_rows_per_language=40)


def test_identifies_language_of_held_out_texts(table, model):
    rows = [
        (generate_prose(-n, 8 + n % 90, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(1, 300)
    ]
    identified = identify_language(table(LABELLED_SCHEMA, *rows), model)
    assert all(
        row.lang == row.nearest_lang == row.accepted_lang
        for row in identified.collect()
    )
    assert "Exchange" not in get_executed_plan(identified)


def test_language_with_two_scripts_gets_one_centroid_per_script(table):
    rows = [
        (generate_prose(n, 200, "north" if n % 3 else "east"), "both")
        for n in range(60)
    ]
    docs = table(LABELLED_SCHEMA, *rows)
    scores = [
        min(row.lang_score for row in identify_language(docs, model).collect())
        for model in (fit_language_model(docs, centroids=k) for k in (1, 2))
    ]
    assert scores[0] < 0.6 and scores[1] > 0.9


def test_rejects_unknown_language(table, model):
    docs = table(
        TEXT_SCHEMA,
        (1, "これは別の言語で書かれた文章です"),
        (2, "kyllä hyvää päivää kaikki"),
    )
    for row in identify_language(docs, model).collect():
        assert row.accepted_lang == "und" and row.nearest_lang in LANGUAGES


def test_edge_case_rows(table, model):
    mostly_south = f"{generate_prose(0, 100)} {generate_prose(0, 200_000, 'south')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (None, generate_prose(1).upper()),
        (5, mostly_south),
    ]
    docs = with_clashing_columns(
        table(TEXT_SCHEMA, *rows, (6, generate_prose(1)), (6, generate_prose(1)))
    )
    actual = identify_language(docs, model).collect()
    assert [row.nearest_lang for row in actual] == ["und"] * 3 + [
        "north",
        "south",
        "north",
        "north",
    ]
    assert [row.lang_score for row in actual[:3]] == [0, 0, 0]
    assert 0 < actual[3].lang_score == actual[5].lang_score == actual[6].lang_score <= 1
    assert identify_language(table(TEXT_SCHEMA), model).isEmpty()


@pytest.mark.parametrize("rows", [[], [("words", None)], [("123", "digits")]])
def test_model_without_training_examples_returns_undetermined(table, rows):
    model = fit_language_model(table(LABELLED_SCHEMA, *rows))
    assert identify_language(table(TEXT_SCHEMA, (1, "words")), model).first()[2:] == (
        "und",
        0,
        "und",
    )


def test_fits_centroids_for_hundreds_of_languages_with_duplicate_rows(spark, table):
    def make_text(language: int) -> str:
        return " ".join(chr(0x4E00 + 5 * language + i) * 2 for i in range(5))

    rows = [(make_text(n), f"{n:03}") for n in range(300)]
    docs = table(
        LABELLED_SCHEMA, *rows, *((str(n), "000") for n in range(99))
    ).crossJoin(spark.range(50))
    model = fit_language_model(docs, max_rows_per_language=2)
    actual = identify_language(table(LABELLED_SCHEMA, *rows), model).collect()
    assert all(row.nearest_lang == row.lang for row in actual)


def test_breaks_language_ties_alphabetically(table):
    docs = table(
        LABELLED_SCHEMA, ("same words", "b"), ("same words", "a"), ("same words", "c")
    )
    assert identify_language(docs, fit_language_model(docs)).first().nearest_lang == "a"


def test_cosine_scores_and_rejections_match_brute_force(table):
    def count_ngrams(text: str) -> Counter:
        letters = "".join(c if c.isalpha() else " " for c in text.lower()) + " "
        ends = range(1, len(letters) + 1)
        ngrams = (
            letters[max(end - n, 0) : end].lstrip() for end in ends for n in (1, 2, 3)
        )
        return Counter(filter(None, ngrams))

    def l2_normalize(vector: dict) -> Counter:
        return Counter(
            {ngram: x / math.hypot(*vector.values()) for ngram, x in vector.items()}
        )

    def tfidf_vector(text: str) -> Counter:
        def idf(ngram: str) -> float:
            return 1 + math.log(
                (1 + len(rows)) / (1 + sum(ngram in count_ngrams(t) for t, _ in rows))
            )

        return l2_normalize(
            {
                ngram: (1 + math.log(n)) * idf(ngram)
                for ngram, n in count_ngrams(text).items()
            }
        )

    def cosine_similarity(text: str, language: str) -> float:
        centroid = l2_normalize(
            sum((tfidf_vector(t) for t, label in rows if label == language), Counter())
        )
        return sum(x * centroid[ngram] for ngram, x in tfidf_vector(text).items())

    def expected_row(text: str) -> tuple:
        score, nearest = max(
            (cosine_similarity(text, language), language) for language in "xy"
        )
        p5_score = np.quantile(
            [cosine_similarity(t, nearest) for t, label in rows if label == nearest],
            0.05,
        )
        return text, nearest, score, nearest if score >= p5_score / 2 else "und"

    rows = [
        ("the hen", "x"),
        ("then, he", "x"),
        ("The net", "x"),
        ("olé lo", "y"),
        ("no sol", "y"),
    ]
    texts = ["he then", "SOL olé", "ten lot", "quiz the quiz quiz"]
    model = fit_language_model(table(LABELLED_SCHEMA, *rows), centroids=1)
    actual = identify_language(table("text string", *zip(texts)), model)
    assert_rows(actual, list(map(expected_row, texts)), tolerance=1e-5)
    assert expected_row(texts[-1])[-1] == "und"
