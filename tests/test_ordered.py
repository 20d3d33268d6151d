"""Distributed running totals, ranks and exact quantiles against pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from truckwise.operators.ordered import average_ranks, counts_near, exact_quantiles, running_totals, value_counts


@pytest.fixture()
def values(spark):
    rng = np.random.default_rng(5)
    # Heavy ties (one hot value) plus a continuous tail, in two groups.
    v = np.concatenate([np.zeros(3000), rng.integers(0, 50, 2000), rng.normal(size=1000)])
    g = np.where(np.arange(len(v)) % 3 == 0, "a", "b")
    pdf = pd.DataFrame({"g": g, "v": v})
    return pdf, spark.createDataFrame(pdf)


def test_running_totals_match_cumsum(values):
    pdf, df = values
    counts = value_counts(df, ["g"], "v")
    got = running_totals(counts, ["g"], "v", ["n"], buckets=16).toPandas()
    for (g, v, cum) in got[["g", "v", "cum_n"]].itertuples(index=False):
        assert cum == int(((pdf.g == g) & (pdf.v <= v)).sum())


def test_average_ranks_match_pandas(values):
    pdf, df = values
    ranks = average_ranks(value_counts(df, ["g"], "v"), ["g"], "v", buckets=8).toPandas()
    for g, part in pdf.groupby("g"):
        want = dict(zip(part.v, part.v.rank(method="average")))
        for v, r in ranks[ranks.g == g][["v", "rank"]].itertuples(index=False):
            assert r == pytest.approx(want[v])


def test_exact_quantiles_match_numpy(values):
    pdf, df = values
    q = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75, 0.0, 1.0]).toPandas().set_index("g")
    for g, part in pdf.groupby("g"):
        want = np.quantile(part.v.to_numpy(), [0.25, 0.5, 0.75, 0.0, 1.0])
        assert q.loc[g, ["q_0", "q_1", "q_2", "q_3", "q_4"]].to_numpy() == pytest.approx(want)


def test_results_survive_repartitioning(values):
    _, df = values
    a = exact_quantiles(df, ["g"], "v", [0.5]).orderBy("g").collect()
    b = exact_quantiles(df.repartition(13), ["g"], "v", [0.5]).orderBy("g").collect()
    assert a == b


def test_quantiles_count_only_values_near_them(spark):
    df = spark.range(200_000).selectExpr("'a' AS g", "id * 0.5 AS v")
    near = counts_near(df, ["g"], "v", [0.25, 0.5]).toPandas()
    assert near.n.sum() == 200_000
    assert len(near) < 2_000
    assert exact_quantiles(df, ["g"], "v", [0.25, 0.5]).first()[1:] == pytest.approx((24_999.875, 49_999.75))


def test_any_sample_gives_exact_quantiles(spark):
    df = spark.range(60_000).selectExpr("element_at(array('a', 'b', NULL), int(id % 3) + 1) AS g", "sqrt(id) AS v")
    ids = np.arange(60_000)
    want = {g: pytest.approx(np.quantile(np.sqrt(ids[ids % 3 == part]), 0.5)) for part, g in enumerate(("a", "b", None))}
    # A fair sample, one of the smallest values, one without group b, and an empty one.
    for rows in ("id % 7 = 0", "v < 9", "g = 'a' OR g IS NULL", "false"):
        sample = df.where(rows.replace("id", "round(v * v)"))
        assert {r["g"]: r["q_0"] for r in exact_quantiles(df, ["g"], "v", [0.5], sample=sample).collect()} == want


def test_quantiles_are_exact_when_the_sketch_misses(spark, monkeypatch):
    monkeypatch.setattr("truckwise.operators.ordered.SKETCH_ACCURACY", 3)
    df = spark.range(50_000).selectExpr("if(id % 2 = 0, 'a', NULL) AS g", "id * id AS v")
    found = {r["g"]: r["q_0"] for r in exact_quantiles(df, ["g"], "v", [0.3]).collect()}
    ids = np.arange(50_000)
    assert found == {g: pytest.approx(np.quantile(ids[ids % 2 == part] ** 2, 0.3)) for g, part in (("a", 0), (None, 1))}
