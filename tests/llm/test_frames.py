import pytest

from tests.compare import assert_rows, values
from tests.llm.prose import TEXT_SCHEMA, generate_prose, with_clashing_columns
from wardset.llm import frames


@pytest.mark.parametrize("most_broadcast", [0, 10])
@pytest.mark.parametrize(
    ("how", "expected"),
    [("inner", [1, 1]), ("left_semi", [1, 1]), ("left_anti", [None, 2])],
)
def test_join_by_id_is_independent_of_broadcast_threshold(
    table, monkeypatch, large_scale, most_broadcast, how, expected
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", most_broadcast)
    docs = with_clashing_columns(
        table(TEXT_SCHEMA, (1, "a"), (1, "a"), (2, "b"), (None, "c"))
    )
    joined = frames.join_by_id(
        docs, "doc_id", table("id int", (1,), (3,), (None,)), how
    )
    assert joined.columns == docs.columns and values(joined, "doc_id") == expected


def test_sample_is_capped_per_class_and_deduplicated(table):
    rows = [("large", generate_prose(n % 200, 5)) for n in range(300)] + [
        ("small", "one text")
    ] * 3
    labelled = table("label string, text string", *rows)
    sample = frames.sample_per_class(labelled, 20)
    assert values(sample, "label") == ["large"] * 20 + ["small"]
    assert len(set(values(sample, "text"))) == 21


def test_duplicate_rows_do_not_affect_sample(spark, table):
    original = table(
        "label string, text string",
        *((str(n % 2), generate_prose(n, 5)) for n in range(100))
    )
    duplicated = original.crossJoin(spark.range(100))
    assert_rows(
        frames.sample_per_class(duplicated, 20),
        frames.sample_per_class(original, 20).collect(),
    )
