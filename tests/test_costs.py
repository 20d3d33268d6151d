"""Exponential cost trend and savings."""

from __future__ import annotations

import numpy as np
import pytest

from truckwise.operators import trend as T
from truckwise.plans import costs


def test_fit_matches_worked_example():
    a, b, sse = T.fit_exponential(np.array([5, 6, 7, 8.0]), np.array([26000, 29000, 32000, 37000.0]))
    assert a == pytest.approx(14319.428, abs=1e-3)
    assert b == pytest.approx(0.1174912, abs=1e-7)
    assert a * np.exp(b * 9) == pytest.approx(41224.72, abs=0.01)
    assert a * np.exp(b * 10) == pytest.approx(46364.27, abs=0.01)


def test_no_nearby_point_fits_better():
    t, y = np.array([0, 1, 2, 3, 4.0]), np.array([100, 130, 150, 210, 260.0])
    a, b, sse = T.fit_exponential(t, y)
    for da in (-1e-3, 1e-3):
        for db in (-1e-6, 1e-6):
            assert sse <= float(((y - (a * (1 + da)) * np.exp((b + db) * t)) ** 2).sum()) + 1e-9


def test_projection_and_savings(spark):
    series = spark.createDataFrame([(1, y, float(c)) for y, c in [(2022, 26000), (2023, 29000), (2024, 32000), (2025, 37000)]],
                                   "depot_id bigint, year int, cost double")
    fits = T.fit_trends(series, ["depot_id"], 2017)
    proj = {r["year"]: (r["cost"], r["actual"]) for r in T.project(series, fits, ["depot_id"], 2, 2017).collect()}
    assert proj[2025] == (37000.0, True)
    assert proj[2026][0] == pytest.approx(41224.72, abs=0.01) and proj[2027][0] == pytest.approx(46364.27, abs=0.01)
    base = spark.createDataFrame([(1, 2025, 37000.0, True), (1, 2026, 41700.0, False), (1, 2027, 47000.0, False)],
                                 "depot_id bigint, year int, cost double, actual boolean")
    saved = sorted((r["year"], r["savings"]) for r in T.savings(base, ["depot_id"], 19625.0, 1.0).collect())
    assert saved == [(2025, 17375.0), (2026, 22075.0), (2027, 27375.0)]


def test_one_year_has_no_fit(spark):
    series = spark.createDataFrame([(1, 2025, 10.0)], "depot_id bigint, year int, cost double")
    row = T.fit_trends(series, ["depot_id"]).first()
    assert row["n_years"] == 1 and row["a"] is None and row["sse"] is None


def test_no_curve_fits_a_depot_better(spark, sf001):
    series = {}
    for r in costs.air_series(spark, sf001).collect():
        series.setdefault(r["depot_id"], []).append((r["year"] - 2017.0, float(r["cost"])))
    fits = {r["depot_id"]: r for r in costs.cost_trend_fit(spark, sf001).collect()}
    assert fits.keys() == series.keys()
    scan = np.linspace(-12, 12, 24001)
    for depot, points in series.items():
        t, y = np.array(points).T
        e = np.exp(scan[:, None] * t)
        a = e @ y / (e * e).sum(axis=1)
        sums = ((y - a[:, None] * e) ** 2).sum(axis=1)
        if fits[depot]["sse"] is not None:
            assert fits[depot]["sse"] <= sums.min() * (1 + 1e-9) + 1e-6
        elif len(t) > 1:  # the sum only falls towards an end of the scan
            assert sums.argmin() in (0, len(scan) - 1) or sums.min() >= min(sums[0], sums[-1]) * (1 - 1e-9)


def test_series_without_a_best_curve():
    assert T.fit_exponential(np.array([0, 1.0]), np.array([5.0, 0.0])) is None
    assert T.fit_exponential(np.array([0, 1.0]), np.array([0.0, 0.0])) == (0.0, 0.0, 0.0)
