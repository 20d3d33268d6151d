"""Distances between distributions on values small enough to check by hand."""

from __future__ import annotations

import pytest

from truckwise.operators import drift as D


def test_distances_by_hand(spark):
    cells = [("n", None, float(x), None) for x in (1, 2, 3, 4)] + [("n", 1, float(x), None) for x in (3, 4, 5)]
    cells += [("n", 1, None, None), ("n", 2, None, None)]
    cells += [("c", None, None, t) for t in "aaab"] + [("c", 1, None, t) for t in "bbA"] + [("c", 2, None, "a")]
    cells += [("empty", None, None, None), ("empty", 1, 3.0, None)]
    df = spark.createDataFrame(cells, "feature string, period int, num double, text string")
    found = {(r["feature"], r["period"]): tuple(r)[2:] for r in D.distances(df, [1, 2]).collect()}
    assert found["n", 1] == pytest.approx((25, 25, 0.5))
    assert found["n", 2] == (100, 100, None)
    assert found["c", 1] == pytest.approx((0, 0, 0.75))
    assert found["c", 2] == pytest.approx((0, 0, 0.25))
    assert found["empty", 1] == (0, -100, None)
    assert found["empty", 2] == (None, None, None)
