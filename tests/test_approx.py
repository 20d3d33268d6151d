"""Approximate jobs stay within their stated error of the exact ones."""

from __future__ import annotations

import numpy as np
import pytest

from truckwise.plans import features, profiling, scoring
from truckwise.plans.features import TrainingFeatures


def _sorted_values(spark, folder, feature):
    tf = TrainingFeatures(spark, folder)
    vals = [r["num"] for r in tf.profile.long.where(f"feature = '{feature}' AND num IS NOT NULL").select("num").collect()]
    return np.sort(np.array(vals))


def _rank_ok(values, got, target_pos, tol):
    lo = np.searchsorted(values, got, "left")
    hi = np.searchsorted(values, got, "right") - 1
    return lo - tol <= target_pos <= hi + tol


def test_approx_numeric_summary_within_rank_error(spark, sf001):
    exact = {r["feature"]: r for r in profiling.numeric_summary(spark, sf001).collect()}
    approx = {r["feature"]: r for r in profiling.approx_numeric_summary(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for f, a in approx.items():
        e = exact[f]
        assert (a["count"], a["mean"], a["min"], a["max"], a["rank"]) == (e["count"], e["mean"], e["min"], e["max"], e["rank"])
        vals = _sorted_values(spark, sf001, f)
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_ok(vals, a[q], (len(vals) - 1) * p, 0.01 * len(vals))


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r["feature"]: r["distinct"] for r in profiling.categorical_summary(spark, sf001).collect()}
    approx = {r["feature"]: r["distinct"] for r in profiling.approx_distinct_values(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for f, d in approx.items():
        assert abs(d - exact[f]) <= max(1, 0.05 * exact[f])


def test_approx_impute_plan_within_rank_error(spark, sf001):
    exact = {r["feature"]: r for r in features.impute_numeric_plan(spark, sf001).collect()}
    approx = {r["feature"]: r for r in features.approx_impute_plan(spark, sf001).collect()}
    for f, a in approx.items():
        e = exact[f]
        assert (a["method"], a["had_gaps"]) == (e["method"], e["had_gaps"])
        assert a["skew"] == pytest.approx(e["skew"]) if e["skew"] is not None else a["skew"] is None
        if a["method"] == "mean":
            assert a["value"] == e["value"]
        else:
            vals = _sorted_values(spark, sf001, f)
            assert _rank_ok(vals, a["value"], (len(vals) - 1) * 0.5, 0.01 * len(vals))


def test_approx_auc_within_hundredth(spark, sf001):
    exact = {r["model_version"]: r for r in scoring.roc_auc(spark, sf001).collect()}
    for r in scoring.approx_roc_auc(spark, sf001).collect():
        e = exact[r["model_version"]]
        assert (r["positives"], r["negatives"]) == (e["positives"], e["negatives"])
        assert abs(r["auc"] - e["auc"]) <= 0.01


def test_profile_batches_history_equals_profile_report(spark, sf001):
    per_batch = profiling.profile_batches(spark, sf001).where("batch = 'history'").drop("batch")
    report = profiling.profile_report(spark, sf001)

    def key(r):
        return r["section"], r["feature"] or "", r["metric"]

    a = sorted((key(r), r["value"], r["detail"]) for r in per_batch.collect())
    b = sorted((key(r), r["value"], r["detail"]) for r in report.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[0] == y[0] and x[2] == y[2] and x[1] == pytest.approx(y[1])
