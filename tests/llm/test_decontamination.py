import random
from collections.abc import Iterator
from itertools import product

import pytest

from tests.compare import assert_rows, values
from tests.llm.prose import (
    TEXT_SCHEMA,
    collect_by_id,
    generate_prose,
    with_clashing_columns,
)
from wardset.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    match_benchmark,
)
from wardset.sources.workspace import checkpoint_table

ITEM_SCHEMA = "item_id long, text string"

# These questions are synthetic and do not come from any real benchmark.
RACE_TEMPLATE = (
    "{0} runs {2} {3} every morning and {1} runs {4} {3}. "
    "How many more {5} does {6} run than {1} in {7} {8}?"
)
ORIGINAL_QUESTION = RACE_TEMPLATE.format(
    "Alice", "Bob", 5, "miles", 3, "miles", "Alice", "two", "weeks"
)
CHINESE_TEMPLATE = "商店里有{0}个苹果，上午卖出了{1}个，下午又运来{2}个，请问现在商店里还剩多少个苹果？"
THAI_TEMPLATE = "แม่ค้ามีส้มอยู่{0}ผล ขายไปในตอนเช้า{1}ผล ตอนนี้แม่ค้าเหลือส้มอยู่กี่ผล"
BENCHMARK = [
    *[(10, CHINESE_TEMPLATE.format(35, 12, 8)), (11, THAI_TEMPLATE.format(40, 15))],
    *[
        (1, ORIGINAL_QUESTION),
        (9, ORIGINAL_QUESTION),
        (2, generate_prose("item", 40)),
        (3, "Who wrote about silver lakes?"),
    ],
    *[
        (4, "Yes"),
        (5, None),
        (6, ""),
        (None, generate_prose("nameless")),
        (7, "What is 12 + 35?"),
    ],
]

VERBATIM_CASES = {
    "whole": ORIGINAL_QUESTION,
    "embedded": f"İ {generate_prose(1)} {ORIGINAL_QUESTION} {generate_prose(2)}",
    "shouted": ORIGINAL_QUESTION.upper().replace(" ", "!!\n"),
    "lower case": ORIGINAL_QUESTION.lower(),
    "a part": generate_prose("item", 13),
    "short item": f"{generate_prose(3)} who wrote about silver lakes {generate_prose(4)}",
    "Chinese": f"今天的作业是{CHINESE_TEMPLATE.format(35, 12, 8)}请认真回答",
    "Thai": f"การบ้านวันนี้{THAI_TEMPLATE.format(40, 15)}จงตอบ",
    "bare sum": "So what is 12 + 35 then?",
    "at the end of a long text": f"{generate_prose(5, 200_000)} {ORIGINAL_QUESTION}",
}
REPARAMETERISED_CASES = {
    "numbers": RACE_TEMPLATE.format(
        "Alice", "Bob", "1,250.5", "miles", 7, "miles", "Alice", 9, "weeks"
    ),
    "all": RACE_TEMPLATE.format(
        "Émile", "Li", "twenty-five", "km", 2, "km", "Émile", "one", "month"
    ),
    "Chinese numerals": CHINESE_TEMPLATE.format("一百二十", 7, "3.5万"),
    "Thai digits": THAI_TEMPLATE.format("๙๙", " 7 "),
    "long names": RACE_TEMPLATE.format(
        "Mary Ann", "Li", 8, "feet", 2, "feet", "Mary Ann", 3, "h"
    ),
}
CLEAN_CASES = {
    "prose": generate_prose(6),
    "null": None,
    "empty": "",
    "yes": "Yes",
    "nameless item": generate_prose("nameless"),
    "too small a part": generate_prose("item", 12),
    "a Chinese phrase": "请问现在商店里还剩多少个苹果",
    "a Thai phrase": "ตอนนี้แม่ค้าเหลือส้มอยู่",
    "another sum": "What is 7 + 8?",
    "a third person": RACE_TEMPLATE.format(
        "Carol", "Dave", 5, "miles", 3, "miles", "Erin", 4, "days"
    ),
    "one person": RACE_TEMPLATE.format(
        "Carol", "Carol", 6, "km", 2, "km", "Carol", 4, "days"
    ),
    "mixed units": RACE_TEMPLATE.format(
        "Carol", "Dave", 6, "km", 2, "litres", "Carol", 4, "days"
    ),
}
CASES = VERBATIM_CASES | REPARAMETERISED_CASES | CLEAN_CASES


@pytest.fixture(scope="module")
def docs(table):
    rows = [
        *enumerate(CASES.values()),
        (0, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
    ]
    return with_clashing_columns(table(TEXT_SCHEMA, *rows))


@pytest.fixture(scope="module")
def matches(table, docs):
    return checkpoint_table(
        match_benchmark(docs, with_clashing_columns(table(ITEM_SCHEMA, *BENCHMARK)))
    )


@pytest.fixture(scope="module")
def flags(docs, matches):
    rows_by_id = collect_by_id(flag_contaminated(docs, matches))
    return {case: rows_by_id[doc_id] for doc_id, case in enumerate(CASES)}


@pytest.mark.parametrize("case", CASES)
def test_detects_verbatim_and_consistently_reparameterised_items(flags, case):
    assert flags[case].contaminated == flags[case].n_items == (case not in CLEAN_CASES)
    assert flags[case].n_reparameterised == (case in REPARAMETERISED_CASES)


def test_reports_closest_item_and_coverage(flags):
    actual = [
        (flags[case].closest_item, flags[case].coverage)
        for case in ("all", "a part", "null")
    ]
    assert actual == [(1, 1.0), (2, 13 / 40), (None, 0.0)]


def test_drops_contaminated_rows(docs, matches):
    result = drop_contaminated(docs, matches)
    assert result.columns == docs.columns
    assert values(result, "doc_id") == [
        None,
        *range(len(CASES) - len(CLEAN_CASES), len(CASES)),
    ]


def test_matches_skewed_item_without_broadcast(table, large_scale):
    rows = [
        (
            n,
            f"{generate_prose(n)} {generate_prose(f'item {n % 3 and n}', 20) * (n % 3 < 2)}",
        )
        for n in range(300)
    ]
    items = table(
        ITEM_SCHEMA, *((n, generate_prose(f"item {n}", 20)) for n in range(300))
    )
    actual = match_benchmark(table(TEXT_SCHEMA, *rows), items).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, n % 3 and n) for n in range(300) if n % 3 < 2
    ]


def test_empty_tables(table, docs):
    assert match_benchmark(docs, table(ITEM_SCHEMA)).isEmpty()
    empty_docs = table(TEXT_SCHEMA)
    assert flag_contaminated(
        empty_docs, match_benchmark(empty_docs, table(ITEM_SCHEMA, *BENCHMARK))
    ).isEmpty()


def test_shared_boilerplate_does_not_cause_join_fanout(table):
    instruction = generate_prose("instruction", 18)
    passage = generate_prose("passage", 60)
    items = [
        (n, f"{instruction} {generate_prose(f'question {n}', 4 + n % 20)}")
        for n in range(300)
    ]
    items += [
        (n, f"{passage} {generate_prose(f'question {n}', 15)}") for n in range(300, 320)
    ]
    rows = [(n, f"{instruction} {generate_prose(n, 30) * (n % 2)}") for n in range(500)]
    items += [
        (n, f"{generate_prose('sums', 18)} what is {n} plus 7") for n in range(400, 420)
    ]
    rows += [
        (504, generate_prose("sums", 18)),
        (505, f"{generate_prose('sums', 18)} what is 1 plus 2"),
    ]
    rows += [
        (500, items[40][1]),
        (501, items[59][1]),
        (502, generate_prose("question 59", 23)),
    ]
    result = match_benchmark(
        table(TEXT_SCHEMA, *rows, (503, passage)), table(ITEM_SCHEMA, *items)
    )
    expected = [(500, 40, 1), (501, 59, 1), (502, 59, 23 / 41), (503, 300, 60 / 75)]
    assert_rows(result.drop("verbatim"), [*expected, (505, 400, 1)])


def test_each_template_variant_matches_exactly_once(table):
    rng = random.Random(0)
    # Synthetic questions: {0} and {1} are names, {2} is a unit and the others are numbers.
    templates = [
        "{0} buys {3} {2} of rope and gives {4} {2} to {1}. How much rope does {0} have left?",
        "A tank holds {3} {2} of water. If {0} drains {4} {2} and {1} adds {5}, what is in it?",
        "If {0} walks {3} {2} to school and back on {4} mornings, how far has {0} walked in total?",
        "The price rose from {3} to {4} after {0} sold {5} shares to {1}. What was the whole gain?",
    ]

    def render_question(index: int) -> str:
        names = rng.sample(["Ann", "Bo", "Chidi", "Dara Lee", "Émile", "Farah"], 2)
        unit = rng.choice(["meters", "feet", "liters", "km", "yards"])
        return templates[index % 4].format(
            *names, unit, *rng.sample(range(2, 9_999), 3)
        )

    items = table(ITEM_SCHEMA, *((n, render_question(n)) for n in range(200)))
    docs = table(
        TEXT_SCHEMA,
        *(
            (
                n,
                f"{generate_prose(n, 20)}. {render_question(n)} {generate_prose(-n, 9)}",
            )
            for n in range(400)
        ),
    )
    result = match_benchmark(docs, items).select("doc_id", "item_id", "verbatim")
    assert_rows(result, [(n, n % 4, False) for n in range(400)])


def test_template_matches_agree_with_reference(table):
    rng = random.Random(0)
    slot_values = {
        "name": ["Ann", "Bo", "Cy", "Di"],
        "number": ["1", "2", "3"],
        "unit": ["km", "kg"],
    }
    slot_by_value = {
        value: slot for slot, options in slot_values.items() for value in options
    }

    def to_template(tokens: list[str]) -> list[str]:
        return [slot_by_value.get(token, token) for token in tokens]

    def find_matches(
        doc: list[str], item: list[str], normalise
    ) -> Iterator[tuple[float, bool]]:
        for offset in range(-len(item), len(doc)):
            starts = range(max(-offset, 0), len(item) - 7)
            hits = [
                pos
                for pos in starts
                if normalise(item[pos:][:8]) == normalise(doc[pos + offset :][:8])
            ]
            covered = {pos + step for pos in hits for step in range(8)}
            bindings = {(item[pos], doc[pos + offset]) for pos in covered}
            names = [value for _, value in bindings if value in slot_values["name"]]
            if len(covered) >= 13 and len(dict(bindings)) + len(set(names)) == len(
                bindings
            ) + len(names):
                yield len(covered) / len(item), all(
                    item_token == doc_token for item_token, doc_token in bindings
                )

    def resample_slots(tokens: list[str], probability: float) -> list[str]:
        replacements = [
            rng.choice(slot_values.get(token, [token])) for token in to_template(tokens)
        ]
        return [
            new if rng.random() < probability else old
            for old, new in zip(tokens, replacements)
        ]

    def generate_template(item_id: int) -> list[str]:
        return [
            token
            for pos in range(10)
            for token in (f"w{item_id}x{pos}", rng.choice([*slot_values]))
        ]

    items = [resample_slots(generate_template(item_id), 1) for item_id in range(5)]
    docs = [
        resample_slots(rng.choice(items), n % 4 / 6)[rng.randrange(9) :]
        for n in range(400)
    ]
    expected = [
        (doc_id, item_id, *max(candidates))
        for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items))
        if (
            candidates := [
                *find_matches(doc, item, list),
                *find_matches(doc, item, to_template),
            ]
        )
    ]
    assert len(expected) < 300 and {row[-1] for row in expected} == {True, False}
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, token_lists))) for token_lists in (docs, items)
    )
    assert_rows(
        match_benchmark(table(TEXT_SCHEMA, *doc_rows), table(ITEM_SCHEMA, *item_rows)),
        expected,
    )


def test_closest_item_breaks_coverage_ties_by_smallest_id(table):
    rows = [(1, 7, 0.9, True), (1, 5, 0.9, False), (1, 2, 0.5, True)]
    matches = table(
        "doc_id long, item_id long, coverage double, verbatim boolean", *rows
    )
    assert_rows(
        flag_contaminated(table(TEXT_SCHEMA, (1, "")), matches),
        [(1, True, 3, 1, 0.9, 5)],
    )
