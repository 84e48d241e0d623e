import math
import shutil
from datetime import timedelta
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_distinct, size

from tests.compare import assert_matches_sql, assert_rows, connect_duckdb, values
from tests.hospital import read_rows
from wardset.clinical.build import ComputedVectors, DatabaseBuild
from wardset.clinical.extract import CohortExtract
from wardset.imaging.models import FeatureModel
from wardset.learning.classifier import StudyClassifier
from wardset.learning.recommender import fit_recommender, recommend
from wardset.operators.binary_metrics import binary_metrics
from wardset.operators.embeddings import Embedder
from wardset.plans import learning
from wardset.plans.evaluation import evaluate_ventilation
from wardset.plans.evaluation_sql import VENTILATION_METRICS
from wardset.plans.learning_sql import POPULARITY_METRICS
from wardset.plans.tasks_sql import VENTILATION_LABELS
from wardset.session import map_concurrently
from wardset.sources.saved import SavedTable

EXAMPLE_SCHEMA = "image_embedding array<float>, embedding_ok boolean, age double, gender string, y int"


@pytest.fixture(scope="module")
def learned(spark, data_folder, tmp_path_factory) -> dict:
    """The predictions and the saved metrics of each learning job on the larger sample."""
    root = tmp_path_factory.mktemp("models")

    def run(job) -> tuple:
        output = root / job.__name__
        predictions = job(spark, str(data_folder / "sf0.1"), str(output))
        return predictions, SavedTable(spark, str(output / "metrics")).read()

    jobs = (
        learning.learn_ventilation,
        learning.learn_pneumonia,
        learning.learn_procedure_links,
    )
    return map_concurrently(spark, run, jobs)


@pytest.mark.parametrize(
    ("job", "target"),
    [
        (learning.learn_ventilation, "ventilation_24h"),
        (learning.learn_pneumonia, "pneumonia_next_7d"),
    ],
)
def test_classifiers_beat_chance_on_held_out_studies(learned, job, target):
    scores, metrics = learned[job]
    scored_studies = scores.where("score BETWEEN 0 AND 1").select("study_id").distinct()
    assert scored_studies.count() == scores.count()
    held_out = scores.where("split != 'train' AND embedding_ok")
    assert binary_metrics(held_out, target, "score").first().roc_auc > 0.62
    assert values(metrics, "split") == ["test", "val"]


def test_a_reloaded_classifier_scores_alike_and_copes_with_odd_rows(
    spark, table, tmp_path
):
    train = table(
        EXAMPLE_SCHEMA, *(([n % 2, n], True, 50.0, "F", n % 2) for n in range(20))
    )
    odd = table(
        EXAMPLE_SCHEMA,
        ([1.0, 0.0], True, 50.0, "F", 1),
        ([0.0, 0.0], True, 50.0, "F", 0),
        ([math.nan, 1.0], True, math.inf, None, 2),
        ([None, 1.0], True, None, "?", 3),
        ([1.0], False, math.nan, "M", 4),
    )
    fitted = StudyClassifier.fit(train, "y", dimension=2)
    fitted.save(spark, str(tmp_path))
    reloaded = StudyClassifier.load(spark, str(tmp_path))
    scores = dict(reloaded.score(odd).select("y", "score").collect())
    assert_rows(fitted.score(odd).select("y", "score"), list(scores.items()))
    assert all(0 < score < 1 for score in scores.values())
    assert scores[1] > scores[0]


def test_ages_count_as_they_are_unless_they_are_not_finite(table):
    train = table(
        EXAMPLE_SCHEMA, *(([0.0], True, 10.0 * n, "F", int(n > 9)) for n in range(20))
    )
    ages = [120.0, 150.0, None, math.nan, -math.inf, 1e300]
    rows = table(
        EXAMPLE_SCHEMA, *(([0.0], True, age, "F", n) for n, age in enumerate(ages))
    )
    scores = [
        row.score
        for row in StudyClassifier.fit(train, "y").score(rows).sort("y").collect()
    ]
    assert scores[0] < scores[1] and len(set(scores[2:])) == 1


def test_a_build_with_another_model_is_trained_on_and_scored_without_its_source(
    spark, hospital, tmp_path
):
    source = shutil.copytree(hospital, tmp_path / "source")
    corners = FeatureModel(
        "corners", lambda: lambda batch: batch[:, 0, 0, :3], dimension=3
    )
    folder = str(tmp_path / "database")
    output = tmp_path / "models"
    db = DatabaseBuild(
        spark, source, folder, vectors=ComputedVectors(Embedder(corners))
    ).run()
    source.rename(tmp_path / "elsewhere")

    predictions = learning.train_from_database(spark, folder, str(output))
    columns = ["study_id", "study_time", "image_embedding", "embedding_ok"]
    assert_rows(
        predictions.select(columns), db["studies"].select(columns).dropna().collect()
    )
    labels = predictions.select("study_time", "subject_id", "ventilation_24h")
    assert_matches_sql(labels, VENTILATION_LABELS, hospital)
    rows = predictions.collect()
    assert all(
        len(set(row.ranked_items)) == 12 and 0 < row.pneumonia_score < 1 for row in rows
    )
    assert len({row.ventilation_score for row in rows}) > len(rows) / 2
    assert {row.pneumonia_next_7d for row in rows} == {0, 1, None}
    assert len(list(output.glob("*/training_set/v*/split=train"))) == 3
    index = SavedTable(spark, str(output / "procedure_link" / "item_index")).read()
    items = sorted(
        (row["itemid"], row["label"]) for row in read_rows(hospital, "d_items")
    )
    assert_rows(index, [(number, *item) for number, item in enumerate(items)])
    scores = evaluate_ventilation(spark, folder, predictions=hospital)
    assert_matches_sql(scores, VENTILATION_METRICS, hospital)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([0, 0], 0.0), ([1], 1.0)])
def test_without_both_labels_all_scores_are_equal(
    spark, table, tmp_path, labels, score
):
    rows = table(
        EXAMPLE_SCHEMA, ([1.0], True, 20.0, "F", 0), ([9.0], True, 90.0, "M", 1)
    )
    train = table(
        EXAMPLE_SCHEMA, *(([1.0], True, 50.0, "F", label) for label in labels)
    )
    StudyClassifier.fit(train, "y", dimension=1).save(spark, str(tmp_path))
    assert values(StudyClassifier.load(spark, str(tmp_path)).score(rows), "score") == [
        score,
        score,
    ]


def test_recommender_trusts_large_contexts_and_fills_up_from_the_catalog(spark, table):
    rows = (
        [("heart", [5, 5])] * 200 + [("lung", [7])] * 100 + [("rare", [8]), (None, [8])]
    )
    examples = table("unit string, items array<long>", *rows)
    units = table("unit string", ("heart",), ("lung",), ("rare",), ("new",), (None,))
    model = fit_recommender(examples, "unit", "items", spark.range(10), k=4)
    common = [5, 7, 8, 0]
    expected = {
        "heart": common,
        "lung": [7, 5, 8, 0],
        "rare": common,
        "new": common,
        None: common,
    }
    assert_rows(recommend(units, model, "unit"), list(expected.items()))

    untrained = fit_recommender(examples.limit(0), "unit", "items", spark.range(3), k=4)
    assert (
        values(recommend(units, untrained, "unit"), "ranked_items") == [[0, 1, 2]] * 5
    )


def test_recommender_beats_popularity_on_held_out_rows(learned, data_folder):
    ranked, metrics = learned[learning.learn_procedure_links]
    sizes = ranked.groupBy("split", size(array_distinct("ranked_items"))).count()
    with connect_duckdb(data_folder / "sf0.1") as connection:
        popularity = connection.sql(POPULARITY_METRICS)
        baseline = popularity.select("split, case_count, map_at_12").fetchall()
    assert_rows(sizes, [(split, 12, cases) for split, cases, _ in baseline])
    reached = dict(metrics.select("split", "map_at_12").collect())
    assert all(
        reached[split] > score for split, _, score in baseline if split != "train"
    )


@pytest.mark.parametrize(
    ("job", "delay", "columns"),
    [
        (learning.learn_ventilation, timedelta(hours=24), ["study_id", "score"]),
        (learning.learn_procedure_links, timedelta(0), ["*"]),
    ],
)
def test_the_held_out_period_never_affects_a_prediction(
    spark, hospital, tmp_path, job, delay, columns
):
    unseen_from = CohortExtract(spark, hospital).cutoffs.val + delay
    codes = [row["itemid"] for row in read_rows(hospital, "d_items")]
    swapped = dict(zip(codes, reversed(codes)))
    orders = pq.read_table(f"{hospital}/procedureevents.parquet")
    rows = orders.to_pylist()
    for row in rows:
        if row["starttime"] and row["starttime"] >= unseen_from:
            row["itemid"] = swapped.get(row["itemid"], row["itemid"])
    assert [row["itemid"] for row in rows] != orders["itemid"].to_pylist()
    altered = shutil.copytree(hospital, tmp_path / "altered")
    pq.write_table(
        pa.Table.from_pylist(rows, orders.schema), altered / "procedureevents.parquet"
    )

    first, second = map_concurrently(
        spark, partial(job, spark), [hospital, str(altered)]
    ).values()
    assert_rows(second.select(columns), first.select(columns).collect())
