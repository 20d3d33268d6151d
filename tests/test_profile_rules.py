"""Column kinds, bands, skew and imputation rules on small hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from truckwise.functions.columns import parse_number, parses_as_number, trimmed
from truckwise.operators import impute as I
from truckwise.operators import profile as P
from truckwise.plans.profiling import Profile
from truckwise.sources import readings as R


def _profile(spark, rows, schema, columns):
    df = spark.createDataFrame(rows, schema)
    return Profile(R.clean(df, text_columns=[f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]),
                   columns=columns)


def _kinds(p):
    return {r["feature"]: r["kind"] for r in P.feature_kinds(p.stats).collect()}


def test_kinds_from_values(spark):
    rows = [("1", "1", 0.0, None), ("na", "x", 1.0, None), ("2.5", "2", None, None)]
    p = _profile(spark, rows, "t string, c string, b double, e double", ["t", "c", "b", "e"])
    assert _kinds(p) == {"t": P.NUMERIC, "c": P.CATEGORICAL, "b": P.BINARY, "e": P.BINARY}


def test_padded_and_exponent_text_parses(spark):
    rows = [(" 42 ",), ("1.230e+02",), ("-.5",)]
    p = _profile(spark, rows, "t string", ["t"])
    assert _kinds(p) == {"t": P.NUMERIC}


def test_numbers_are_found_with_one_match(spark):
    texts = ["12", " 12 \n", "\t1e5\x0b", "12\x85", "12\u00a0", "1 2", "", " ", ".5", "5.", "+.5e-3 ", "\x1c12", "12d", "0x1", "NaN", None]
    read = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_number("t").alias("got"), F.when(parses_as_number("t"), trimmed("t").try_cast("double")).alias("want")).collect()
    assert [r["got"] for r in read] == [r["want"] for r in read] and sum(r["got"] is not None for r in read) == 6
    assert "regexp_replace" not in str(parse_number("t"))


def test_jobs_unpivot_only_the_columns_they_need(spark, monkeypatch):
    p = _profile(spark, [(1.5, "a"), (2.5, "b")], "x double, c string", ["x", "c"])
    assert {(r["feature"], r["position"]) for r in p.cells(["c"]).collect()} == {("c", 2)}
    assert p.cells([]).count() == p.long.count() == 4
    read, count = [], P.text_value_counts
    monkeypatch.setattr(P, "text_value_counts", lambda long, *rest: read.append(long) or count(long, *rest))
    assert p.counts.count() == 2
    assert {r["feature"] for r in read[0].collect()} == {"c"}


def test_bands(spark):
    def band(n):
        rows = [(f"v{i}",) for i in range(n)]
        p = _profile(spark, rows, "c string", ["c"])
        return P.cardinality_profile(p.stats, p.counts, 3).first()["band"]

    assert [band(n) for n in (10, 11, 100, 101)] == ["low", "medium", "medium", "high"]


@pytest.mark.parametrize("values,method,value,skew", [
    ([1.0, 2.0, 3.0, None], I.MEAN, 2.0, 0.0),
    ([1.0, 2.0, 10.0, None], I.MEDIAN, 2.0, 1.652317),
    ([1.0, 2.0, None], I.MEDIAN, 1.5, None),
    ([5.0, 5.0, 5.0, None], I.MEAN, 5.0, 0.0),
])
def test_numeric_plan_rules(spark, values, method, value, skew):
    p = _profile(spark, [(v,) for v in values] + [(7.5,)] * 0, "x double", ["x"])
    plan = I.numeric_plan(p.long, p.stats).first()
    assert plan["method"] == method
    assert plan["value"] == pytest.approx(value)
    assert (plan["skew"] is None) if skew is None else plan["skew"] == pytest.approx(skew, abs=1e-6)
    assert plan["had_gaps"] is True


@pytest.mark.parametrize("values,method,value", [
    (["a", "a", "b", None], I.MODE, "a"),
    (["a", "a", "b", "b", None], I.SPECIAL, "Missing"),
])
def test_categorical_plan_rules(spark, values, method, value):
    p = _profile(spark, [(v,) for v in values], "c string", ["c"])
    plan = I.categorical_plan(p.stats, p.counts, exclude=()).first()
    assert (plan["method"], plan["value"]) == (method, value)


def test_fill_twice_changes_nothing(spark):
    df = spark.createDataFrame([(1.0, None), (None, "a")], "x double, c string")
    once = I.apply_fill(df, {"x": 3.0}, {"c": "z"})
    twice = I.apply_fill(once, {"x": 3.0}, {"c": "z"})
    assert sorted(once.collect()) == sorted(twice.collect())
    assert all(r["x"] is not None and r["c"] is not None for r in once.collect())


def test_bins_at_powers_of_two(spark):
    sizes = [n for e in range(2, 62) for n in (2**e - 1, 2**e, 2**e + 1)]
    found = spark.createDataFrame([(n,) for n in sizes], "n long").select("n", P.bin_count(F.col("n")).alias("k")).collect()
    assert all(2 ** (r["k"] - 2) < r["n"] <= 2 ** (r["k"] - 1) for r in found)
