"""Yearly cost series, exponential trend fits and savings projections.

The ledger is reduced to one row per (group, year) by grouped aggregation;
a group's series then holds one row per year, so the least-squares fit of
``cost = a * exp(b * (year - origin))`` runs per group in ``applyInPandas``
over a handful of rows.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from truckwise.functions.columns import utc_year
from truckwise.session import ship_by_value

FIT_SCHEMA_FIELDS = "n_years int, a double, b double, sse double"

# The per-group fit runs in Python workers; send this module's code with it.
ship_by_value(sys.modules[__name__])


def air_ledger(ledger: DataFrame, system: str = "air") -> DataFrame:
    """One row per entry (exact repeats count once) for one system, amount present."""
    picked = ledger.where((F.lower(F.trim(F.col("system"))) == system) & F.col("amount").isNotNull())
    return picked.dropDuplicates(["entry_id"])


def yearly_costs(ledger: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Exact decimal cost and entry count per group and UTC service year."""
    return ledger.groupBy(*groups, utc_year("service_at").alias("year")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("cost"))


def fit_exponential(t: np.ndarray, y: np.ndarray) -> tuple[float, float, float] | None:
    """Least squares a, b of y = a exp(b t) on raw values, and the minimised sum of squares.

    For a given b the best a has a closed form, so only b is searched: a scan
    finds every dip of the sum of squares, and bisection of its slope refines
    each. Returns None when no a and b reach the lowest sum: it then only
    falls towards a curve through the first or the last value alone.
    """
    t = np.asarray(t, dtype=float)
    y = np.asarray(y, dtype=float)
    if not y.any():
        return 0.0, 0.0, 0.0
    # Scaled to a unit span and peak, so that one scan suits every series.
    start, span, peak = t.min(), float(np.ptp(t)), float(np.abs(y).max())
    u, v = (t - start) / span, y / peak

    def at(b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best factor, sum of squares and its slope for each b; exponents are at most 0."""
        e = np.exp(np.multiply.outer(b, u) - np.maximum(b, 0)[:, None])
        a = e @ v / (e * e).sum(axis=1)
        r = v - a[:, None] * e
        return a, (r * r).sum(axis=1), -2 * a * (r * e * u).sum(axis=1)

    # Beyond the scan neighbouring years differ by e^40 and the sum is at its limit.
    widest = 40 * span / np.diff(np.unique(t)).min()
    grid = np.linspace(-widest, widest, int(200 * widest) + 1)
    slope = at(grid)[2]
    dips = np.flatnonzero((slope[:-1] < 0) & (slope[1:] >= 0))
    low, high = grid[dips], grid[dips + 1]
    for _ in range(60):
        middle = (low + high) / 2
        falling = at(middle)[2] < 0
        low, high = np.where(falling, middle, low), np.where(falling, high, middle)
    limit = (v @ v) - max(v[t == t.min()][0] ** 2, v[t == t.max()][0] ** 2)
    if not len(dips):
        return None
    factors, sums, _ = at(high)
    best = int(np.argmin(sums))
    if sums[best] >= limit * (1 - 1e-12) and limit > 0:
        return None
    b = float(high[best] / span)
    a = float(factors[best] * peak * np.exp(-max(high[best], 0.0) - b * start))
    r = y - a * np.exp(b * t)
    return a, b, float(r @ r)


def fit_trends(series: DataFrame, groups: Sequence[str], origin: int = 2017) -> DataFrame:
    """Per group: years in the series, fitted a and b, and the sum of squared errors.

    All three are null under 2 years and for series that no exponential fits best.
    """
    groups = list(groups)
    types = {f.name: f.dataType.simpleString() for f in series.schema.fields}
    schema = ", ".join([f"{g} {types[g]}" for g in groups] + [FIT_SCHEMA_FIELDS])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        out = {g: [pdf[g].iloc[0]] for g in groups}
        n = len(pdf)
        out["n_years"] = [n]
        fitted = fit_exponential(pdf["year"].to_numpy(float) - origin, pdf["cost"].to_numpy(float)) if n > 1 else None
        out.update(zip(("a", "b", "sse"), ([x] for x in fitted or (None, None, None))))
        return pd.DataFrame(out)

    data = series.select(*groups, "year", F.col("cost").cast("double").alias("cost"))
    return data.groupBy(*groups).applyInPandas(fit, schema)


def project(series: DataFrame, fits: DataFrame, groups: Sequence[str], horizon: int = 2, origin: int = 2017) -> DataFrame:
    """Rows for each group's last actual year (actual cost) and the ``horizon`` years after (fitted)."""
    groups = list(groups)
    w = Window.partitionBy(*groups).orderBy(F.col("year").desc())
    # One row per group and year: the window sees a few rows per group.
    last = series.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        *groups, F.col("year").alias("last"), F.col("cost").cast("double").alias("last_cost"))
    fitted = fits.where(F.col("a").isNotNull()).join(last, groups, "inner")
    rows = fitted.select(*groups, "a", "b", "last", "last_cost",
                         F.explode(F.sequence(F.col("last"), F.col("last") + horizon)).alias("year"))
    trend = F.col("a") * F.exp(F.col("b") * (F.col("year") - origin))
    actual = F.col("year") == F.col("last")
    return rows.select(*groups, F.col("year").cast("int").alias("year"),
                       F.when(actual, F.col("last_cost")).otherwise(trend).alias("cost"), actual.alias("actual"))


def savings(projection: DataFrame, groups: Sequence[str], model_cost: float = 19625.0, growth: float = 1.0) -> DataFrame:
    """baseline - model_cost * growth^k for the k-th projected year (k = 0 for the first)."""
    groups = list(groups)
    first = projection.groupBy(*groups).agg(F.min("year").alias("_first"))
    joined = projection.join(first, groups, "inner")
    k = F.col("year") - F.col("_first")
    model = F.lit(float(model_cost)) * F.pow(F.lit(float(growth)), k.cast("double"))
    return joined.select(*groups, "year", F.col("cost").alias("baseline"), model.alias("model"),
                         (F.col("cost") - model).alias("savings"), "actual")
