"""Tests for large-scale optimizations, run on small datasets with lowered thresholds."""

import re
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    sha2,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.compare import assert_rows
from wardset.clinical.extract import CohortExtract
from wardset.clinical.studies import embed_studies, resolve_image_store
from wardset.clinical.tasks import PNEUMONIA, PROCEDURE_LINKS, VENTILATION
from wardset.operators.annotations import TableKeys, annotate_table
from wardset.operators.bloom import BloomFilter
from wardset.operators.embeddings import Embedder
from wardset.operators.graph import graph_edges, graph_nodes
from wardset.operators.joins import (
    salted_join,
    filter_by_known_keys,
    lookup_join,
    filter_by_batch_keys,
)
from wardset.operators.temporal import Timeline, flag_future_self, future_event_kinds
from wardset.plans.embeddings import embedding_coverage
from wardset.plans.evaluation import _join_predictions
from wardset.sources.sizes import will_broadcast

NUM_ROWS = 60_000


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the query plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\d\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def max_task_share(df: DataFrame) -> float:
    """Return the largest fraction of the total payload produced by a single task."""
    partition_sizes = df.groupBy(spark_partition_id()).agg(F.sum(length("payload")))
    sizes = [size for _, size in partition_sizes.collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which half of the rows share the same keys and timestamp."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    time = expr("TIMESTAMP_NTZ '2150-01-01'") + key * lit(timedelta(minutes=1))
    payload = sha2(col("id").cast("string"), 256).alias("payload")
    return spark.range(NUM_ROWS, numPartitions=16).select(
        key.alias("a"), (-key).alias("b"), time.alias("time"), payload
    )


def test_will_broadcast_respects_session_threshold(spark, spark_settings):
    assert will_broadcast(spark.range(10))
    assert not will_broadcast(spark.range(10**9))
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not will_broadcast(spark.range(10))


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_consecutive_lookup_joins_split_hot_key(skewed, large_scale, how):
    first = skewed.select("a").distinct()
    second = first.where("a != 1")
    assert max_task_share(skewed.join(first, "a", how).join(second, "a", how)) >= 0.5
    assert (
        max_task_share(
            lookup_join(lookup_join(skewed, first, ["a"], how), second, ["a"], how)
        )
        < 0.25
    )


def test_flag_future_self_avoids_skew_from_duplicate_anchors(skewed, large_scale):
    flagged = flag_future_self(
        skewed, "a", "time", timedelta(days=1), {"flag": lit(True)}
    )
    assert max_task_share(flagged.where("flag = 0")) < 0.25


def test_salted_join_handles_skew_on_both_sides_without_losing_rows(
    spark, spark_settings
):
    left = spark.range(1000).selectExpr("nullif(least(id, 3), 0) AS key", "id AS x")
    right = spark.range(300).selectExpr(
        "least(id, 3) AS key", "id AS y", "'row' AS payload"
    )
    salted = salted_join(left, right, ["key"], slice_rows=20)
    expected = left.join(right, "key")
    assert salted.columns == expected.columns
    assert salted.count() == expected.count() and expected.exceptAll(salted).isEmpty()
    with spark_settings({"spark.sql.adaptive.enabled": "false"}):
        assert max_task_share(salted) < 0.3


def test_non_broadcastable_key_sets_shuffle_large_table_once(
    spark, skewed, large_scale
):
    filtered = filter_by_known_keys(
        skewed, {"a": spark.range(1000), "b": spark.range(-10, 1)}
    )
    joins = [
        line for line in get_executed_plan(filtered).splitlines() if "Join" in line
    ]
    assert len(joins) == 3 and all(key in joins[0] for key in ("a#", "b#"))
    assert "Broadcast" not in get_executed_plan(filtered)
    assert filtered.count() == NUM_ROWS // 2 + 5


def test_key_sets_as_large_as_the_table_are_joined_directly(spark, skewed, large_scale):
    filtered = filter_by_known_keys(
        skewed, {"a": spark.range(NUM_ROWS), "b": spark.range(-10, 1)}
    )
    assert get_executed_plan(filtered).count("Join") == 2
    assert filtered.count() == NUM_ROWS // 2 + 5


def test_lookup_join_prefilters_large_table_with_broadcast_semi_join(
    spark, spark_settings
):
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined = lookup_join(
            spark.range(-1, 2), spark.range(NUM_ROWS).withColumn("x", lit(7)), ["id"]
        )
        assert sorted(joined.collect()) == [(-1, None), (0, 7), (1, 7)]
    assert any(
        "Broadcast" in line and "LeftSemi" in line
        for line in get_executed_plan(joined).splitlines()
    )


@pytest.mark.parametrize(
    "task", [VENTILATION, PNEUMONIA, PROCEDURE_LINKS], ids=lambda t: t.name
)
def test_tasks_use_only_equi_joins_and_return_same_rows_without_broadcasts(
    spark, hospital, spark_settings, task
):
    expected = sorted(task.table(CohortExtract(spark, hospital)).collect())
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        labels = task.table(CohortExtract(spark, hospital))
        assert sorted(labels.collect()) == expected
    for operator in (
        "Cartesian",
        "NestedLoop",
        "Broadcast",
        "SinglePartition",
        "Python",
        "Arrow",
    ):
        assert operator not in get_executed_plan(labels)


def test_scan_prunes_columns_and_pushes_down_not_null_filter(
    spark, hospital, spark_settings
):
    with spark_settings({"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(CohortExtract(spark, hospital)["chartevents"])
    [scan] = [line for line in plan.splitlines() if "chartevents.parquet" in line]
    assert "IsNotNull(valuenum)" in scan and "storetime" not in scan


def test_measurements_are_filtered_first_and_incoming_batch_is_shuffled_once(
    spark, hospital, large_scale
):
    db = CohortExtract(spark, hospital)
    batch_df = db.cut("chartevents", db.source["chartevents"])
    assert not any(
        "value" in columns for columns in shuffled_columns(db["chartevents"])
    )
    assert sum("charttime" in columns for columns in shuffled_columns(batch_df)) == 1
    assert_rows(batch_df, db["chartevents"].collect())


def test_image_bytes_are_not_shuffled(spark, hospital, spark_settings):
    db = CohortExtract(spark, hospital)
    embed_args = db["studies"], resolve_image_store(db.source), Embedder()
    expected = embed_studies(*embed_args).collect()
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "1k",
    }
    with spark_settings(conf):
        embedded = embed_studies(*embed_args)
        bloom_filtered = embed_studies(*embed_args, True)
        for shuffles in map(
            shuffled_columns, (embedded, embedding_coverage(spark, hospital))
        ):
            assert shuffles and not any("content" in columns for columns in shuffles)
        assert "_bloom_bits" in get_executed_plan(bloom_filtered)
        assert_rows(embedded, expected, tolerance=0)
        assert_rows(bloom_filtered, expected, tolerance=0)


@pytest.mark.parametrize(
    ("max_words", "most"), [(1 << 20, 1_050), (256, 2_000), (1, NUM_ROWS)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_words, most):
    bloom = BloomFilter(spark.range(1_000), xxhash64("id"), max_words)
    matches = sorted(
        row.id for row in bloom.thin(spark.range(NUM_ROWS), xxhash64("id")).collect()
    )
    assert matches[:1_000] == list(range(1_000)) and len(matches) <= most
    hashes = spark.range(NUM_ROWS).select(xxhash64("id")).toArrow()[0].to_numpy()
    assert np.flatnonzero(bloom.tester()(hashes.view(np.uint64))).tolist() == matches


def test_future_event_kinds_avoids_skew_from_high_volume_day(spark):
    entity = "if(id % 3 = 0, -1, id) AS entity"
    time = "TIMESTAMP_NTZ '2150-01-01' + id * INTERVAL 1 SECOND"
    anchors = spark.range(12_000).selectExpr(
        entity, f"{time} AS seen", "'row' AS payload"
    )
    events = spark.range(13_000, 13_900).selectExpr(
        entity, f"{time} AS start", "id AS kind"
    )
    timeline = Timeline("entity", "seen", "start")
    event_kinds = future_event_kinds(
        anchors, events, timeline, timedelta(days=1), "kind"
    )
    assert event_kinds.count() == 4_000 * 300 and max_task_share(event_kinds) < 0.3


def test_graph_edges_avoids_skew_from_high_degree_node(spark, large_scale):
    orders = spark.range(NUM_ROWS).selectExpr("id", "id % 2 * id AS code")
    tables = {
        "orders": annotate_table(orders, TableKeys("id", {"code": "codes"})),
        "codes": annotate_table(spark.range(NUM_ROWS).toDF("code"), TableKeys("code")),
    }
    edges = graph_edges(tables, graph_nodes(tables))
    assert max_task_share(edges.selectExpr("string(src_index) AS payload")) < 0.3


def test_join_predictions_avoids_skew_from_hot_study_id(spark, skewed, large_scale):
    labels = skewed.selectExpr(
        "a AS study_id", "payload AS split", "1 AS pneumonia_next_7d"
    )
    predictions = spark.range(NUM_ROWS).selectExpr(
        "id AS study_id", "'m' model_name", "id pneumonia_score"
    )
    joined = _join_predictions(labels, predictions.distinct(), PNEUMONIA)
    assert max_task_share(joined.selectExpr("split AS payload")) < 0.3


@pytest.mark.parametrize("patients", [0, 3, 2_000])
def test_filter_by_batch_keys_reads_only_matching_rows(spark, tmp_path, patients):
    spark.range(5_000).write.parquet(str(tmp_path / "saved"))
    filtered = filter_by_batch_keys(
        spark.read.parquet(str(tmp_path / "saved")), spark.range(patients), "id"
    )
    assert filtered.count() == patients
    assert ("PushedFilters: [In(id" in get_executed_plan(filtered)) == (patients == 3)
