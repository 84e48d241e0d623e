import base64
import os
import random
import re
import string
from itertools import pairwise
from math import inf
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.llm.prose import (
    TEXT_SCHEMA,
    collect_by_id,
    get_executed_plan,
    generate_prose,
    with_clashing_columns,
)
from wardset.llm.secrets import DEFAULT_VOCABULARY, scan_secrets

# All credentials in this file are fake test data and grant no access.
FAKE_SECRET = "q7Zx9KfT2mWv8LpR4bYc6NhJ"


def collect_secret_spans(table, texts: list, **options) -> list[list[tuple]]:
    rows_by_id = collect_by_id(
        scan_secrets(table(TEXT_SCHEMA, *enumerate(texts)), **options)
    )
    return [
        list(map(tuple, rows_by_id[doc_id].secrets)) for doc_id in range(len(texts))
    ]


def reference_secret_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span(2)) for m in assignments if len(m[2]) > 5]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 19
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 23
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_patterns_match_brute_force(table):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        " = ",
    ]
    fragments += [":", '"', "'", " ", "\n", "😀", "é"]
    fragments += ["AKIA", "ABCD1234", "0123456789ab", "abc", "x-y.z"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(2_000)]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(table, texts)
    ]
    assert actual == [reference_secret_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_keys_by_token_density(table):
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randrange(20, 60))) for _ in range(200)]
    keys += [
        base64.b64encode(rng.randbytes(size)).decode() for size in (20, 31, 32, 300_000)
    ]
    actual = collect_secret_spans(table, [f"😀 use {key} here" for key in keys])
    assert actual == [[("random", 6, 6 + len(key))] for key in keys]


def test_does_not_flag_digests_identifiers_or_words(table):
    non_secrets = [
        "D41D8CD98F00B204E9800998ECF8427E",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "users/123e4567-e89b-12d3-a456-426614174000",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "9807915762804490 INV-2031-0042-7719",
        "x86_64-pc-linux-gnu/lib64/qt5 getElementsByTagName internationalisation",
        "einpfauaueinchpf",
        generate_prose(0, 5_000, "south"),
        FAKE_SECRET,
    ]
    assert collect_secret_spans(table, non_secrets, known=[FAKE_SECRET]) == [[]] * len(
        non_secrets
    )


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
def test_single_case_key_detection_matches_brute_force_across_lengths(table, letters):
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }

    def is_random_key(key: str) -> bool:
        tokens = [letter.encode() for letter in key]
        while pairs := [
            (ranks.get(a + b, inf), i) for i, (a, b) in enumerate(pairwise(tokens))
        ]:
            rank, i = min(pairs)
            if rank == inf:
                break
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        return len(key) < 2 * len(tokens) and sum(
            c in "aeiou" for c in key
        ) < 0.4 * len(key)

    rng = random.Random(0)
    lengths = (16, 24, 30, 31, 40)
    keys = [
        "".join(rng.choices(letters, k=length))
        for length in lengths
        for _ in range(200)
    ]
    detected = list(map(bool, collect_secret_spans(table, keys)))
    assert detected == [is_random_key(key.lower()) for key in keys]
    shortest_key_hits, *longer_key_hits = (
        sum(detected[i : i + 200]) for i in range(0, len(keys), 200)
    )
    assert shortest_key_hits >= 160 and min(longer_key_hits) >= 180
    words = ["ANTIDISESTABLISHMENTARIANISM", "Supercalifragilisticexpialidocious"]
    assert collect_secret_spans(table, words) == [[], []]


def test_edge_case_rows(table):
    long_text = generate_prose(0, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (None, f"token={FAKE_SECRET}"),
        (4, f"{long_text} {FAKE_SECRET}"),
        (4, f"{long_text} {FAKE_SECRET}"),
    ]
    docs = with_clashing_columns(table(TEXT_SCHEMA, *rows)).withColumn(
        "secrets", lit("replaced")
    )
    scanned = scan_secrets(docs)
    assert scanned.columns == docs.columns and "Exchange" not in get_executed_plan(
        scanned
    )
    trailing_spans = [
        ("random", len(long_text) + 1, len(long_text) + 1 + len(FAKE_SECRET))
    ]
    actual = [list(map(tuple, row.secrets)) for row in scanned.collect()]
    assert actual == [[], [], [("assign", 6, 30)], trailing_spans, trailing_spans]
    assert scan_secrets(table(TEXT_SCHEMA)).isEmpty()


def test_invalid_utf8_bytes_count_as_one_character_each(spark):
    # The first byte is deliberately invalid UTF-8.
    docs = spark.range(1).selectExpr(
        "concat(cast(X'FF' AS string), ' token=abcdef') AS text"
    )
    assert tuple(scan_secrets(docs).first().secrets[0]) == ("assign", 8, 14)


def test_requires_vocabulary(table, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        scan_secrets(table(TEXT_SCHEMA))
