import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows
from wardset.operators.preceding import preceding_values

ROW_SCHEMA = "name string, place long, value long"


@pytest.mark.parametrize("most", [1, 4, 70])
def test_preceding_values_carry_across_batches_and_pages(
    table, large_scale, spark_settings, most
):
    rng = random.Random(most)
    # Each segment is (group, row count, non-null fraction); some span multiple pages.
    segments = [
        ("a", 5, 0),
        ("b", 150, 0.8),
        ("b", 90, 0),
        ("b", 60, 0.05),
        ("d", 9, 1),
    ]
    segments += [(f"c{n}", 6, 0.5) for n in range(20)]
    row_specs = [
        (name, fraction) for name, length, fraction in segments for _ in range(length)
    ]
    rows = []
    history = defaultdict(list)
    expected = []
    for position, (name, non_null_fraction) in enumerate(row_specs):
        value = rng.randrange(1000) if rng.random() < non_null_fraction else None
        rows.append((name, position, value))
        if value is not None:
            history[name].append(value)
        elif history[name]:
            expected.append((name, position, history[name][-most:]))
    rng.shuffle(rows)
    conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with spark_settings(conf):
        result = preceding_values(
            table(ROW_SCHEMA, *rows), ["name"], [col("place")], "value", most
        )
    assert_rows(result, expected)


def test_empty_input_returns_no_rows(table):
    assert_rows(
        preceding_values(table(ROW_SCHEMA), ["name"], [col("place")], "value", 3), []
    )
