import random
from itertools import accumulate

from pyspark.sql.functions import col, desc

from tests.compare import assert_rows
from tests.test_scale import shuffled_columns
from wardset.operators.ranking import dense_index, remap_keys, running_totals


def test_dense_index_has_no_gaps_across_partitions_and_groups(table, large_scale):
    rng = random.Random(0)
    group_sizes = {"big": 900, "small": 2, None: 40}
    keys = {g: rng.sample(range(-(2**61), 2**61), n) for g, n in group_sizes.items()}
    rows = [
        (group, key) for group in keys for key in [*keys[group], *keys[group][:5], None]
    ]
    index = dense_index(table("name string, key long", *rows), "key", by=["name"])
    assert_rows(
        index, [(g, key, n) for g in keys for n, key in enumerate(sorted(keys[g]))]
    )


def test_dense_index_handles_string_keys_and_empty_input(table):
    assert_rows(
        dense_index(table("key string", ("b",), ("B",)), "key"), [("B", 0), ("b", 1)]
    )
    assert_rows(dense_index(table("key long"), "key"), [])


def test_running_totals_continue_across_partitions(table, large_scale):
    amounts = {"big": [n % 7 for n in range(500)], None: [3, 0, 4]}
    rows = [(group, -n, x) for group in amounts for n, x in enumerate(amounts[group])]
    df = table("name string, score int, x long", *rows)
    assert_rows(
        running_totals(df, ["name"], [desc("score")], ["x"]),
        [
            (group, -n, x, cumulative_sum, sum(xs))
            for group, xs in amounts.items()
            for n, (x, cumulative_sum) in enumerate(zip(xs, accumulate(xs)))
        ],
    )


def test_running_totals_continue_across_batches_without_reshuffling(
    spark, spark_settings
):
    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        totals = running_totals(
            spark.range(100).selectExpr("id", "id x"), [], [col("id")], ["x"]
        )
    assert not any("id" in columns for columns in shuffled_columns(totals))
    assert_rows(totals, [(n, n, n * (n + 1) // 2, 4_950) for n in range(100)])


def test_remapping_drops_unknown_and_null_keys(table):
    index = table("key long, node_index long", (50, 0), (70, 1))
    df = table("note string, key long", ("a", 70), ("a", 70), ("b", 60), ("c", None))
    assert_rows(remap_keys(df, index, "key"), [("a", 1), ("a", 1)])
