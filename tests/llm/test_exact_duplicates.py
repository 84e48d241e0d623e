import hashlib
import random
import re
from collections import Counter

import pytest

from tests.compare import assert_rows, values
from tests.llm.prose import (
    TEXT_SCHEMA,
    get_executed_plan,
    generate_prose,
    with_clashing_columns,
)
from wardset.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)

ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (4, "\t\r\n"),
        (5, "a  b"),
        (6, "a\x0bb"),
        (7, "a b "),
    ],
    *[
        (8, "a\xa0b"),
        (9, "A b"),
        (10, "twice"),
        (10, "twice"),
        (None, "twice"),
        (None, "no id"),
    ],
    *[(11, "é" * 500_000), (12, "é" * 500_000), (13, "é" * 500_000 + "!")],
    *[(n, "hot" if n % 3 == 0 else generate_prose(n % 70)) for n in range(100, 250)],
]


def reference_exact_duplicates(rows: list[tuple]) -> list[tuple]:
    texts = [re.sub(r"[ \t-\r]+", " ", text or "") for _, text in rows]
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_ids = [
            row[0] for row, other_text in zip(rows, texts) if other_text == text
        ]
        keep_id = min((n for n in duplicate_ids if n is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append(
            (doc_id, keep_id, len(duplicate_ids), doc_id == keep_id, digest)
        )
    return expected


@pytest.mark.parametrize("counters", [1, 5, 10_000])
def test_result_is_independent_of_hot_key_split(table, counters):
    docs = with_clashing_columns(table(TEXT_SCHEMA, *ROWS))
    assert_rows(
        find_exact_duplicates(docs, counters=counters), reference_exact_duplicates(ROWS)
    )


def test_plan_broadcasts_hot_keys_and_has_no_python_udfs(table, large_scale):
    plan = get_executed_plan(
        find_exact_duplicates(table(TEXT_SCHEMA, *ROWS), counters=5)
    )
    assert (
        plan.count("BroadcastHashJoin") == 2
        and plan.count("Exchange hashpartitioning") == 1
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def test_heavy_hitter_counts_are_within_error_bound(table):
    rng, counters = random.Random(0), 9
    numbers = [int(rng.paretovariate(0.7)) for _ in range(3_000)]
    df = table("n long", *((n,) for n in numbers)).repartition(7)
    estimated_counts = dict(find_heavy_hitters(df, "n", counters).collect())
    assert 0 < len(estimated_counts) <= counters
    for number, count in Counter(numbers).items():
        assert (
            count - len(numbers) / (counters + 1)
            <= estimated_counts.get(number, 0)
            <= count
        )


def test_heavy_hitters_use_partial_aggregation_before_shuffle(spark):
    plan = get_executed_plan(
        find_heavy_hitters(spark.range(5_000, numPartitions=40), "id", 9)
    )
    sketch_plan = plan[plan.index("BroadcastExchange") :]
    assert (
        "partial_collect_frequent_items" in sketch_plan
        and "hashpartitioning" not in sketch_plan
    )


def test_keeps_one_row_per_distinct_text(table):
    docs = with_clashing_columns(table(TEXT_SCHEMA, *ROWS[:11]))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == [1, 3, 5, 7, 8, 9, 10]


def test_empty_table(table):
    assert find_exact_duplicates(table(TEXT_SCHEMA)).isEmpty()
