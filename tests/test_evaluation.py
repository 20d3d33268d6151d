"""Cost-sensitive evaluation on small hand-built score tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from truckwise.operators import evaluation as E

# (label, score) pairs with a tie at 0.5 across the classes.
SIX = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.2), (1, 0.1), (0, 0.05)]


@pytest.fixture()
def six(spark):
    return spark.createDataFrame(SIX, "label int, score double").withColumn("g", F.lit("m"))


def test_cost_at_both_cuts(six):
    loose = E.decision_cost(six, ["g"], 0.5, strict=False).first()
    strict = E.decision_cost(six, ["g"], 0.5, strict=True).first()
    assert loose["cost"] == 560
    assert strict["cost"] == 1025


def test_auc_counts_ties_half(six):
    row = E.roc_auc(six, ["g"]).first()
    assert row["positives"] == 3 and row["negatives"] == 3
    assert row["auc"] == pytest.approx(6.5 / 9)


def test_auc_equals_trapezoid_under_curve(six):
    pts = sorted((r["point"], r["fpr"], r["tpr"]) for r in E.roc_curve(six, ["g"]).collect())
    area = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(pts, pts[1:]))
    assert area == pytest.approx(6.5 / 9)
    assert pts[-1][1:] == (1.0, 1.0)
    assert all(b[1] >= a[1] and b[2] >= a[2] for a, b in zip(pts, pts[1:]))


def test_custom_grid_and_cheapest(six):
    curve = E.cost_curve(six, ["g"], [0.05, 0.08, 0.1, 0.2, 0.5])
    costs = [r["cost"] for r in curve.orderBy("grid_index").collect()]
    assert costs == [105, 95, 95, 570, 560]
    best = E.cheapest_threshold(curve, ["g"]).first()
    assert best["threshold"] == 0.08 and best["grid_index"] == 1


def test_default_grid_is_the_double_sequence():
    grid = E.default_grid()
    assert len(grid) == 198 and grid[0] == 0.001 and grid[-1] == 0.001 + 197 * 0.0005


def test_published_counts_give_published_metrics(spark):
    # Rows rebuilt from the published counts: TP 367, FP 612, FN 8, TN 15013.
    rows = [(1, 0.9)] * 367 + [(0, 0.9)] * 612 + [(1, 0.0)] * 8 + [(0, 0.0)] * 15013
    df = spark.createDataFrame(rows, "label int, score double").withColumn("g", F.lit(1))
    cost = E.decision_cost(df, ["g"], 0.021, strict=False).first()
    assert cost["cost"] == 19295
    rep = {r["class"]: r for r in E.classification_report(df, ["g"], 0.021).collect()}
    assert rep["1"]["precision"] == pytest.approx(0.375, abs=5e-4)
    assert rep["1"]["recall"] == pytest.approx(0.979, abs=5e-4)
    assert rep["1"]["f1"] == pytest.approx(0.542, abs=5e-4)
    acc = E.accuracy(df, ["g"], 0.021).first()
    assert acc["accuracy"] == pytest.approx(0.961, abs=5e-4)


def test_confusion_cells_sum_to_rows(six):
    cells = E.confusion_matrix(six, ["g"], 0.021).collect()
    assert len(cells) == 4 and sum(r["count"] for r in cells) == 6


def test_approx_auc_within_bound(spark):
    import random

    rnd = random.Random(3)
    rows = [(int(rnd.random() < 0.1), round(rnd.random(), 3)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "label int, score double").withColumn("g", F.lit(1))
    exact = E.roc_auc(df, ["g"]).first()["auc"]
    approx = E.approx_roc_auc(df, ["g"]).first()["auc"]
    assert abs(exact - approx) <= 0.01
