"""Laws of jobs whose result has no plain-SQL form."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from truckwise.functions.columns import READER_MISSING_TOKENS
from truckwise.plans import features, readings_jobs
from truckwise.plans.inputs import current_readings, labelled, table
from truckwise.sources import readings as R


@pytest.mark.parametrize("job", [features.prune_higher_variance, features.prune_first, features.prune_lower_missing])
def test_no_strong_pair_survives_pruning(spark, sf001, job):
    dropped = {r["dropped"] for r in job(spark, sf001).collect()}
    corr = {(r["feature_a"], r["feature_b"]): r["r"] for r in features.corr_spearman(spark, sf001).collect()}
    kept = {f for pair in corr for f in pair} - dropped
    for a, b in itertools.combinations(sorted(kept), 2):
        r = corr.get((a, b), corr.get((b, a)))
        assert r is None or abs(r) < 0.7
    steps = [r["step"] for r in job(spark, sf001).orderBy("step").collect()]
    assert steps == list(range(1, len(steps) + 1))


def test_read_readings_keeps_every_row(spark, sf001):
    got = readings_jobs.read_readings(spark, sf001)
    assert got.count() == table(spark, sf001, "air_readings").count()
    assert [f.name for f in got.schema.fields] == R.COLUMNS
    for c in R.STRING_COLUMNS:
        assert got.where(F.col(c).isin(*READER_MISSING_TOKENS)).count() == 0
    for c in R.DOUBLE_FEATURES:
        assert got.where(F.isnan(c)).count() == 0


def test_assembled_arrays_follow_table_order(spark, sf001):
    arrays = {r["reading_id"]: (r["label"], r["features"]) for r in readings_jobs.assemble_features(spark, sf001).collect()}
    lab = labelled(current_readings(spark, sf001)).select("reading_id", "label", *R.DOUBLE_FEATURES).collect()
    assert len(arrays) == len(lab)
    for r in lab:
        label, feats = arrays[r["reading_id"]]
        assert label == r["label"] and len(feats) == 26
        assert feats == [r[c] for c in R.DOUBLE_FEATURES]
