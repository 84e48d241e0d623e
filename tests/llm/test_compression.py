import base64
import math
import random
import re
from collections import Counter

import pytest
import zstandard

from tests.compare import assert_rows
from tests.llm.prose import (
    TEXT_SCHEMA,
    collect_by_id,
    get_executed_plan,
    generate_prose,
    with_clashing_columns,
)
from wardset.llm.compression import (
    PROSE_LIMITS,
    CompressionBands,
    apply_quality_rules,
    measure_compression,
)
from wardset.llm.text_counts import count_text_features


def generate_varied_text(
    seed: int, n_words: int, alphabet: str = "etaoinshrdlucmfw"
) -> str:
    """Generate Zipf-distributed synthetic words that compress about as well as prose."""
    rng = random.Random(seed)
    vocabulary = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(5_000)
    ]
    return " ".join(
        rng.choices(vocabulary, [1 / rank for rank in range(1, 5_001)], k=n_words)
    )


def generate_base64_text(size: int) -> str:
    return base64.encodebytes(random.Random(size).randbytes(size)).decode()


def generate_form_lines(n_lines: int) -> str:
    """Generate boilerplate lines with no repeated word 8-grams."""
    return "".join(
        f"unsubscribe-from-this-newsletter {n} privacy-policy\n" for n in range(n_lines)
    )


# All texts are synthetic.
VERDICT_CASES = {
    "prose": (generate_varied_text(1, 400), None),
    "twenty words": (generate_varied_text(2, 20), None),
    "a long text": (generate_varied_text(3, 200_000), None),
    "wide characters": (generate_varied_text(4, 900, "กขคงจชดตนบปมยรลว"), None),
    "a small attachment": (
        f"{generate_varied_text(5, 2_000)} {generate_base64_text(2_000)}",
        None,
    ),
    "nineteen words": (generate_varied_text(6, 19), "too_short"),
    "null": (None, "too_short"),
    "empty": ("", "too_short"),
    "said twice": (f"{generate_varied_text(7, 50)} " * 2, "repeated_words"),
    "a form": (generate_form_lines(100), "repetitive"),
    "an attachment": (generate_base64_text(3_000), "incompressible"),
    "prose and a form": (
        f"{generate_varied_text(8, 1_000)} {generate_form_lines(90)}",
        "repetitive_chunks",
    ),
    "prose and an attachment": (
        f"{generate_varied_text(9, 1_000)} {generate_base64_text(4_000)}",
        "incompressible_chunks",
    ),
}


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols, n_dup_lines = sum(c in "#*$%&|<>" for c in text), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def reference_ratios(data: bytes) -> tuple[float, float, float]:
    lower = max(row for row in PROSE_LIMITS if row[0] <= len(data))
    upper = min((row for row in PROSE_LIMITS if row[0] > len(data)), default=lower)
    weight = math.log(len(data) / lower[0]) / (math.log(upper[0] / lower[0]) or 1)
    floor, ceiling = (a + weight * (b - a) for a, b in zip(lower[1:], upper[1:]))
    n_chars = sum(byte & 0xC0 != 0x80 for byte in data)
    return (
        len(zstandard.compress(data, 3)) / len(data),
        floor * n_chars / len(data),
        ceiling,
    )


def test_text_counts_match_reference(table):
    rng = random.Random(0)
    parts = [
        "a",
        "b",
        "é#",
        "𝄞<|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "a b c d e f g h\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    texts += [None, " \n \n ", "x " * 8, "x " * 9, generate_prose("long", 150_000)]
    result = count_text_features(table(TEXT_SCHEMA, *enumerate(texts))).drop("text")
    assert_rows(
        result, [(n, *reference_counts(text or "")) for n, text in enumerate(texts)]
    )


def test_compression_metrics_match_reference(table):
    def reference_metrics(data: bytes) -> tuple:
        chunks = [data[start : start + 1_024] for start in range(0, len(data), 1_024)]
        chunk_metrics = [(len(chunk), *reference_ratios(chunk)) for chunk in chunks]
        bytes_below_floor = sum(
            size for size, ratio, floor, _ in chunk_metrics if ratio < floor
        )
        bytes_above_ceiling = sum(
            size for size, ratio, _, ceiling in chunk_metrics if ratio > ceiling
        )
        return (
            *reference_ratios(data),
            bytes_below_floor / len(data),
            bytes_above_ceiling / len(data),
        )

    texts = [text for text, _ in VERDICT_CASES.values() if text] + [
        "x",
        "x" * 1_024,
        "x" * 1_025,
    ]
    result = measure_compression(table(TEXT_SCHEMA, *enumerate(texts))).drop("text")
    assert_rows(
        result, [(n, *reference_metrics(text.encode())) for n, text in enumerate(texts)]
    )


def test_quality_rules_report_expected_rejection_reasons(table):
    rows = [(n, text) for n, (text, _) in enumerate(VERDICT_CASES.values())]
    rows_by_id = collect_by_id(apply_quality_rules(table(TEXT_SCHEMA, *rows)))
    expected = {case: rejection for case, (_, rejection) in VERDICT_CASES.items()}
    assert {
        case: rows_by_id[n].rejection for n, case in enumerate(VERDICT_CASES)
    } == expected
    for row in rows_by_id.values():
        assert row.kept == (row.rejection is None)
        assert row.base_failed == (row.rejection in ("too_short", "repeated_words"))


def test_repeated_word_fraction_at_threshold_passes(table):
    repeated_text = generate_varied_text(1, 15)
    unique_words = [f"w{n}" for n in range(70)]
    rows = [
        (count, f"{repeated_text} {' '.join(unique_words[:count])} {repeated_text}")
        for count in (69, 70)
    ]
    result = apply_quality_rules(table(TEXT_SCHEMA, *rows)).select(
        "doc_id", "base_failed"
    )
    assert_rows(result, [(69, True), (70, False)])


def test_handles_edge_case_rows_and_column_collisions_without_shuffle(table):
    rows = [
        (None, generate_varied_text(1, 99)),
        (1, generate_varied_text(1, 99)),
        (1, generate_varied_text(1, 99)),
        (None, None),
    ]
    docs = with_clashing_columns(table(TEXT_SCHEMA, *rows))
    result = apply_quality_rules(
        docs.selectExpr("*", "'old' AS kept", "'old' AS n_words")
    )
    assert result.columns[
        : len(docs.columns)
    ] == docs.columns and "Exchange" not in get_executed_plan(result)
    assert_rows(
        result.select("doc_id", "kept"),
        [(None, True), (1, True), (1, True), (None, False)],
    )
    assert apply_quality_rules(table(TEXT_SCHEMA)).collect() == []


def test_rejects_unsorted_limits():
    with pytest.raises(ValueError, match="ascending"):
        CompressionBands(limits=PROSE_LIMITS[::-1])
