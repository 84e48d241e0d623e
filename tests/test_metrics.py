import math
import random

import pytest

from tests.compare import assert_rows, connect_duckdb
from wardset.operators.binary_metrics import approx_curve_areas, binary_metrics
from wardset.operators.ranking_metrics import ranking_metrics
from wardset.plans import evaluation, evaluation_sql

SCORE_SCHEMA = "model string, score double, label int"


def make_scores_df(table, groups: dict):
    return table(
        SCORE_SCHEMA, *((name, *pair) for name in groups for pair in groups[name])
    )


def reference_auc_metrics(pairs: list[tuple]) -> tuple[float, float]:
    positives, negatives = (
        [score for score, label in pairs if label == c] for c in (1, 0)
    )
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    auprc, recall, precision = 0.0, 0.0, 1.0
    for threshold in sorted({score for score, _ in pairs}, reverse=True):
        top_labels = [label for score, label in pairs if score >= threshold]
        next_recall = sum(top_labels) / len(positives)
        next_precision = sum(top_labels) / len(top_labels)
        auprc += (next_recall - recall) * (next_precision + precision) / 2
        recall, precision = next_recall, next_precision
    return u_statistic / len(positives) / len(negatives), auprc


def random_groups() -> dict:
    rng = random.Random(0)
    labels = [int(rng.random() < 0.3) for _ in range(400)]
    scores = [(rng.random() + label) / 3 + rng.random() / 3 for label in labels]
    return {
        "spread": list(zip(scores, labels)),
        "tied": [(round(score, 1), label) for score, label in zip(scores, labels)],
        "crowded": [
            (0.5 + score * 1e-9, label) for score, label in zip(scores, labels)
        ],
        None: [(score * 100 - 50, label) for score, label in zip(scores, labels)],
    }


def test_binary_metrics_match_hand_computed_values(table):
    groups = {
        "mixed": [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 1), (0.3, 0), (0.1, 0)],
        "tied": [(0.9, 1), (0.9, 0), (None, 1), (math.nan, 1)],
        "negative": [(0.5, 0)],
        "positive": [(0.1, 1)],
    }
    assert_rows(
        binary_metrics(make_scores_df(table, groups), "label", "score", ["model"]),
        [
            ("mixed", 6, 3, 5 / 6, 61 / 72, 2 / 3, 2 / 3),
            ("tied", 2, 1, 0.5, 0.75, 0.5, 2 / 3),
            ("negative", 1, 0, None, None, 1.0, None),
            ("positive", 1, 1, None, 1.0, 0.0, 0.0),
        ],
    )
    assert_rows(
        binary_metrics(table(SCORE_SCHEMA), "label", "score"),
        [(0, 0, None, None, None, None)],
    )


def test_auc_is_exact_when_group_spans_multiple_partitions(table, large_scale):
    groups = random_groups()
    metrics = binary_metrics(make_scores_df(table, groups), "label", "score", ["model"])
    expected = [(name, *reference_auc_metrics(pairs)) for name, pairs in groups.items()]
    assert_rows(metrics.select("model", "roc_auc", "auprc"), expected)


@pytest.mark.parametrize("bins", [4, 200, 16_384])
def test_approx_auc_is_within_error_bound_across_score_distributions(table, bins):
    groups = random_groups()
    scores_df = make_scores_df(table, groups)
    rows = approx_curve_areas(
        scores_df, "label", "score", ["model"], bins=bins
    ).collect()
    assert len(rows) == len(groups)
    for row in rows:
        roc_auc, auprc = reference_auc_metrics(groups[row.model])
        assert row.row_count == 400
        assert row.roc_auc == pytest.approx(roc_auc, abs=0.005)
        assert row.auprc == pytest.approx(auprc, abs=0.02)


def test_approx_auc_is_close_to_exact_auc_for_both_tasks(spark, hospital):
    queries = {
        "ventilation": evaluation_sql.VENTILATION_METRICS,
        "pneumonia": evaluation_sql.PNEUMONIA_METRICS,
    }
    with connect_duckdb(hospital) as connection:
        exact_metrics = {
            (task, *row[:2]): row[2:6]
            for task, sql in queries.items()
            for row in connection.sql(sql).fetchall()
        }
    estimates = evaluation.approx_curve_areas(spark, hospital).collect()
    assert {row[:3]: row[3:] for row in estimates} == {
        group: (
            total,
            positives,
            pytest.approx(roc_auc, abs=0.005),
            pytest.approx(auprc, abs=0.02),
        )
        for group, (total, positives, roc_auc, auprc) in exact_metrics.items()
    }


def test_ranking_metrics_match_hand_computed_values(table):
    cases = table(
        "name string, ranked array<long>, truth array<long>",
        ("plain", [1, 9, 2], [1, 1, 2]),
        ("repeated", [1, 1, None, 2], [1, 2, None]),
        ("many", [3, 2, 1], [1, 2, 3, 4, 5, 6]),
        ("silent", None, [1]),
        ("silent", [], [1]),
        ("no case", [1], []),
    )
    assert_rows(
        ranking_metrics(cases, "truth", "ranked", 3, ["name"]),
        [
            ("plain", 1, 2 / 3, 1.0, 5 / 6),
            ("repeated", 1, 1 / 3, 0.5, 0.5),
            ("many", 1, 1.0, 0.5, 1.0),
            ("silent", 2, 0.0, 0.0, 0.0),
        ],
    )
