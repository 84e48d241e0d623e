import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.prose import (
    TEXT_SCHEMA,
    collect_by_id,
    generate_prose,
    with_clashing_columns,
)
from wardset.llm import periodic_runs
from wardset.llm.periodic_runs import collapse_periodic_runs
from wardset.llm.tiles import RunRule, generate_tiles, z_function


def reference_periodic_runs(words: list[str], rule: RunRule = RunRule()) -> list[tuple]:
    runs = []
    for period in range(1, len(words) // rule.min_repeats + 1):
        match_mask = "".join(
            "=" if a == b else " " for a, b in zip(words, words[period:])
        )
        for match in re.finditer("=+", match_mask):
            run = words[match.start() : match.end() + period]
            if len(run) >= max(rule.min_words, rule.min_repeats * period):
                if all(run[shift:] != run[:-shift] for shift in range(1, period)):
                    runs.append((match.start(), len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeated_words(words: list[str], runs: list[tuple]) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def generate_periodic_words(rng: random.Random, depth: int = 3) -> list[str]:
    """Generate words in periodic runs that are nested, adjacent, truncated or just below the minimum length."""
    if not depth:
        return rng.choices("abé"[: rng.randint(1, 3)], k=rng.randint(1, 3))
    words = []
    for _ in range(rng.randint(1, 3)):
        unit = generate_periodic_words(rng, rng.randrange(depth))
        words += (unit * 6)[: rng.randint(1, 6 * len(unit))]
    return words


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_z_function_returns_common_prefix_lengths(values):
    def common_prefix_length(shift: int) -> int:
        return max(
            n
            for n in range(len(values) - shift + 1)
            if values[shift:][:n] == values[:n]
        )

    assert z_function(values, len(values) + 1) == [
        common_prefix_length(n) for n in range(len(values) + 1)
    ]


@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2), RunRule(25, 3)])
def test_runs_and_collapsed_texts_match_brute_force(table, rule):
    rng = random.Random(rule.min_words)
    texts = [generate_periodic_words(rng) for _ in range(500)]
    docs = table(TEXT_SCHEMA, *enumerate(map(" ".join, texts)))
    actual = collect_by_id(collapse_periodic_runs(docs, rule=rule))
    assert max(run.period for row in actual.values() for run in row.runs) > 64
    for doc_id, words in enumerate(texts):
        runs = reference_periodic_runs(words, rule)
        assert actual[doc_id].runs == runs
        assert actual[doc_id].collapsed_text == " ".join(
            remove_repeated_words(words, runs)
        )


def test_detects_every_period_and_offset_only_when_min_length_is_met(table):
    cases = [
        (period, start, n_missing)
        for period in range(1, 19)
        for start in range(50)
        for n_missing in (0, 1)
    ]

    def make_text(period: int, start: int, n_missing: int) -> str:
        run = [f"w{i % period}" for i in range(max(6, 4 * period) - n_missing)]
        return " ".join([*map(str, range(start)), *run, *["end"] * (start % 2)])

    actual = collect_by_id(
        collapse_periodic_runs(
            table(TEXT_SCHEMA, *enumerate(make_text(*c) for c in cases))
        )
    )
    for doc_id, (period, start, n_missing) in enumerate(cases):
        assert actual[doc_id].runs == (
            [] if n_missing else [(start, max(6, 4 * period), period)]
        )


def test_edge_case_rows(table):
    unit = " ".join(map(str, range(20_000)))
    cases = [
        (None, None, [], ""),
        (1, "", [], ""),
        (2, " \n", [], " \n"),
        (3, " Go:\n ha ha\tha\r\nha ha ha\n\nend ", [(1, 6, 1)], " Go:\n ha\n\nend "),
        (4, "ha ha ha Ha ha ha", [], "ha ha ha Ha ha ha"),
        (5, "\xa0".join("x" * 9), [], "\xa0".join("x" * 9)),
        *[(6, "𝄞 " * 6 + "é " * 6, [(0, 6, 1), (6, 6, 1)], "𝄞 é ")] * 2,
        (6, "another text under the same id", [], "another text under the same id"),
        (None, f"{unit} " * 5 + "end", [(0, 100_000, 20_000)], f"{unit} end"),
        (7, "a " * 50_000, [(0, 50_000, 1)], "a "),
    ]
    docs = with_clashing_columns(table(TEXT_SCHEMA, *(case[:2] for case in cases)))
    actual = collapse_periodic_runs(
        docs.selectExpr("*", "1 AS collapsed_text", "2 AS runs")
    )
    assert actual.columns == [*docs.columns, "collapsed_text", "runs"]
    assert_rows(actual.select("doc_id", "text", "runs", "collapsed_text"), cases)


def test_empty_table(table):
    actual = collapse_periodic_runs(table(TEXT_SCHEMA))
    assert (
        actual.columns == ["doc_id", "text", "runs", "collapsed_text"]
        and actual.collect() == []
    )


def test_heavily_duplicated_text_is_solved_once(spark, table, monkeypatch, large_scale):
    call_count = spark.sparkContext.accumulator(0)
    solve_tile = periodic_runs.solve_tile

    def solve_tile_spy(*tile):
        call_count.add(1)
        return solve_tile(*tile)

    monkeypatch.setattr(periodic_runs, "solve_tile", solve_tile_spy)
    rows = [(n, f"plain text {n}" if n % 3 else "x " * 6) for n in range(900)]
    actual = collapse_periodic_runs(table(TEXT_SCHEMA, *rows).repartition(4)).select(
        "doc_id", "runs"
    )
    assert_rows(actual, [(n, [] if n % 3 else [(0, 6, 1)]) for n, _ in rows])
    assert call_count.value == 1


def test_prose_yields_few_tiles():
    tiles = generate_tiles(
        pa.array([generate_prose(n, 1_000) for n in range(50)]), RunRule()
    )
    assert sum(len(octave.words.values) for octave in tiles) < 100


@pytest.mark.parametrize("period", [1, 2, 7, 100])
def test_long_run_is_not_retiled_in_every_higher_octave(period):
    text = " ".join(f"w{i % period}" for i in range(100_000))
    tiles = generate_tiles(pa.array([text]), RunRule())
    assert sum(len(octave.words.values) for octave in tiles) < 6 * 100_000


def test_detects_run_whose_unit_is_long_run_plus_one_word(table):
    units = [
        [*pattern * repeats, "x"]
        for pattern in ("a", "ab", "aab")
        for repeats in (15, 16, 63, 200)
    ]
    texts = [
        (unit * 6)[start : start + 4 * len(unit)] for unit in units for start in (0, 9)
    ]
    actual = collect_by_id(
        collapse_periodic_runs(table(TEXT_SCHEMA, *enumerate(map(" ".join, texts))))
    )
    for doc_id, words in enumerate(texts):
        assert (0, len(words), len(words) // 4) in actual[doc_id].runs
        assert actual[doc_id].runs == reference_periodic_runs(words)
