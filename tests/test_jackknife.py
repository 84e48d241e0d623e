import random

from tests.compare import assert_rows
from wardset.operators.jackknife import (
    leave_one_out_mean,
    paired_difference,
    leave_one_out_roc_auc,
)


def reference_auroc(rows: list[tuple]) -> float | None:
    pair_scores = [
        (a > b) + (a == b) / 2 for *_, p, a in rows if p for *_, q, b in rows if not q
    ]
    return sum(pair_scores) / len(pair_scores) if pair_scores else None


def test_leave_one_cluster_out_auroc_matches_brute_force(table, large_scale):
    rng = random.Random(0)
    rows = [
        ("many", max(rng.randint(-9, 15), 0), n % 3 // 2, rng.randrange(9))
        for n in range(150)
    ]
    rows += [
        ("one positive", 1, 1, 5),
        ("one positive", 2, 0, 3),
        ("one positive", 3, 0, 5),
    ]
    df = table(
        "part string, who long, label int, score double", *rows, ("many", 99, 1, None)
    )
    expected = [
        (
            key,
            cluster,
            reference_auroc(group),
            reference_auroc([r for r in group if r[1] != cluster]),
        )
        for key, cluster in {row[:2] for row in rows}
        for group in [[row for row in rows if row[0] == key]]
    ]
    assert_rows(leave_one_out_roc_auc(df, "label", "score", "who", ["part"]), expected)


def test_mean_difference_standard_error_matches_closed_form(table):
    # Differences of 1, 2 and 6 have sample variance 7. Standard error is undefined for one cluster.
    rows = [("three", n, True, 10.0 + diff) for n, diff in enumerate([1, 2, 6])]
    rows += [("three", n, False, 10.0) for n in range(3)]
    rows += [("one", 0, True, 1.0), ("one", 0, True, 2.0), ("one", 0, False, 1.0)]
    df = table("part string, who long, first boolean, x double", *rows)
    estimates = leave_one_out_mean(df, "x", "who", ["part", "first"])
    expected = [("three", 3, 13, 10, 3, (7 / 3) ** 0.5), ("one", 1, 1.5, 1, 0.5, None)]
    assert_rows(paired_difference(estimates, "first", "who", ["part"]), expected)
