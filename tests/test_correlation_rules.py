"""Pair-wise ranking, pruning walks and principal components on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from truckwise.operators import correlation as C
from truckwise.operators import projection as X
from truckwise.operators import prune as PR


def test_spearman_ranks_within_pair_rows(spark):
    df = spark.createDataFrame([(1.0, 10.0), (2.0, None), (3.0, 30.0), (4.0, 20.0), (5.0, None), (6.0, 40.0)],
                               "a double, b double")
    r = C.spearman(df, ["a", "b"]).first()
    assert r["n"] == 4 and r["r"] == pytest.approx(0.8)


def test_constant_side_gives_null(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    assert C.spearman(df, ["a", "b"]).first()["r"] is None
    assert C.pearson(df, ["a", "b"]).first()["r"] is None


def test_spearman_matches_pandas_with_ties(spark):
    import pandas as pd

    rng = np.random.default_rng(1)
    x = rng.integers(0, 5, 400).astype(float)
    y = x + rng.normal(size=400)
    y[rng.random(400) < 0.3] = np.nan
    pdf = pd.DataFrame({"a": x, "b": y})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, b double")
    got = C.spearman(df, ["a", "b"]).first()["r"]
    assert got == pytest.approx(pdf.corr(method="spearman").loc["a", "b"])


def test_prune_keeps_larger_variance_and_skips_dropped():
    pairs = [("A", "B", 0.9), ("B", "C", 0.8)]
    drops = PR.choose_drops(pairs, PR.HIGHER_VARIANCE, {"A": 3.0, "B": 2.0, "C": 1.0})
    assert drops == [("B", "A", 0.9)]


def test_prune_rules_and_bad_strategy():
    pairs = [("kb", "ka", 0.95)]
    assert PR.choose_drops(pairs, PR.FIRST) == [("kb", "ka", 0.95)]
    assert PR.choose_drops(pairs, PR.LOWER_MISSING, missing={"kb": 1, "ka": 5}) == [("ka", "kb", 0.95)]
    with pytest.raises(ValueError):
        PR.choose_drops(pairs, "largest")


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 1))
    m = np.hstack([base + 0.1 * rng.normal(size=(300, 1)), -base, rng.normal(size=(300, 1))])
    cols = ["a", "b", "c"]
    df = spark.createDataFrame([tuple(map(float, r)) for r in m], "a double, b double, c double")
    z = X.standardize(df, cols)
    comps, ratios = X.principal_components(z, cols, 2)
    zn = (m - m.mean(0)) / m.std(0)
    vals, vecs = np.linalg.eigh(np.cov(zn.T))
    order = np.argsort(vals)[::-1]
    want = X.fix_signs(vecs[:, order[:2]])
    assert comps == pytest.approx(want, abs=1e-8)
    assert ratios == pytest.approx(vals[order[:2]] / vals.sum())


def test_ranges_change_nothing(spark, monkeypatch):
    from truckwise.operators import ordered

    rng = np.random.default_rng(4)
    x = rng.integers(0, 7, 600).astype(float)
    y = np.where(rng.random(600) < 0.2, np.nan, x * 2 + rng.normal(size=600))
    z = np.where(rng.random(600) < 0.5, 0.0, rng.normal(size=600))  # a value held by half the rows
    rows = [tuple(None if np.isnan(v) else float(v) for v in t) for t in zip(x, y, z)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    cols = ["a", "b", "c"]
    whole = {(r["feature_a"], r["feature_b"]): (r["n"], r["r"]) for r in C.spearman(df, cols).collect()}
    # Tiny ranges force several range buckets per column.
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", 40)
    ranged = {(r["feature_a"], r["feature_b"]): (r["n"], r["r"]) for r in C.spearman(df, cols).collect()}
    assert whole.keys() == ranged.keys()
    for k, (n, r) in whole.items():
        assert ranged[k][0] == n and ranged[k][1] == pytest.approx(r, abs=1e-12)


def test_pairs_match_pandas_where_columns_miss_rows_together(spark):
    import pandas as pd

    rng = np.random.default_rng(5)
    m = rng.normal(size=(500, 6)) + rng.normal(size=(500, 1)) + 1e6
    m[:, 1] = np.round(m[:, 1])  # ties
    m[rng.random(500) < 0.3, 2:4] = np.nan  # two columns missing in the same rows
    m[rng.random(500) < 0.6, 4] = np.nan
    m[np.isnan(m[:, 4]), 5] = 0.1  # constant beside column e only where e is missing
    m[:, 5] = np.where(np.isnan(m[:, 4]), m[:, 5], 0.3)
    cols = list("abcdef")
    pdf = pd.DataFrame(m, columns=cols)
    pdf["id"] = np.arange(500)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               ", ".join(f"{c} double" for c in cols) + ", id long").repartition(3)
    for method, got in (("pearson", C.pearson(df, cols)), ("spearman", C.spearman(df, cols, "id")),
                        ("spearman", C.spearman(df, cols))):
        want = pdf[cols].corr(method=method)
        rows = got.collect()
        assert len(rows) == 15
        for r in rows:
            a, b = r["feature_a"], r["feature_b"]
            assert r["n"] == len(pdf[[a, b]].dropna())
            if (a, b) == ("e", "f"):
                assert r["r"] is None
            else:
                assert r["r"] == pytest.approx(want.loc[a, b], abs=1e-9)


def test_no_rows_and_single_columns(spark):
    df = spark.createDataFrame([], "a double, b double")
    for f in (C.pearson, C.spearman):
        assert [tuple(r) for r in f(df, ["a", "b"]).collect()] == [("a", "b", 0, None)]
        assert f(df, ["a"]).count() == 0


def test_ranks_cross_few_bytes(spark):
    """What is sent per value must not grow by a whole number for each pattern of missing rows."""
    rng = np.random.default_rng(6)
    m = rng.normal(size=(20_000, 12))
    m[rng.random(m.shape) < 0.05] = np.nan
    df = spark.createDataFrame(m.tolist(), ", ".join(f"c{i} double" for i in range(12))).repartition(2)
    patterns = np.arange(12)
    ranked = C._ranked(C._sent(df, [np.empty(0)] * 12, patterns.tolist()), patterns)
    sent = ranked.selectExpr("sum(length(places) + length(steps)) AS bytes", "sum(items) AS items").first()
    assert sent["items"] == np.count_nonzero(~np.isnan(m))
    assert sent["bytes"] < 12 * sent["items"]  # 12 numbers of 8 bytes would be 96
