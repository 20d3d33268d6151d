"""Imputation plans fitted on one table and applied to any other.

A plan is a small DataFrame with one row per column (method, value,
evidence); applying it is a single projection of ``coalesce(column, value)``
per planned column, so new data with new gaps is filled the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from truckwise.functions.columns import parse_number
from truckwise.operators import profile as P
from truckwise.operators.ordered import exact_quantiles

MEAN, MEDIAN, MODE, SPECIAL = "mean", "median", "mode", "special category"
SPECIAL_VALUE = "Missing"
SKEW_LIMIT = 0.5


def medians(long: DataFrame, stats: DataFrame, exact: bool = True, groups: Sequence[str] = (),
            sample: DataFrame | None = None) -> DataFrame:
    """Median of ``num`` for every numeric feature: exact, or within a 1e-4 rank error.

    ``sample``, some rows of ``long``, makes exact medians faster.
    """
    keys = [*groups, "feature"]
    # At most one row per profiled column.
    numeric = F.broadcast(stats.where(F.col("kind") == P.NUMERIC).select(*keys))
    values = long.where(F.col("num").isNotNull()).join(numeric, keys, "left_semi")
    if exact:
        return exact_quantiles(values, keys, "num", [0.5], sample=sample).select(*keys, F.col("q_0").alias("median"))
    return values.groupBy(*keys).agg(F.percentile_approx("num", 0.5, 10_000).alias("median"))


def numeric_plan(long: DataFrame, stats: DataFrame, exact: bool = True, sample: DataFrame | None = None) -> DataFrame:
    """Mean when |skew| < 0.5, else the median (also when the skew is undefined), for every numeric column."""
    numeric = stats.where(F.col("kind") == P.NUMERIC)
    med = medians(long, stats, exact, sample=sample)
    planned = numeric.join(med, "feature", "left")
    use_mean = F.coalesce(F.abs("skew") < SKEW_LIMIT, F.lit(False))
    return planned.select(
        "feature", "position",
        F.when(use_mean, MEAN).otherwise(MEDIAN).alias("method"),
        F.when(use_mean, F.col("mean")).otherwise(F.col("median")).alias("value"),
        "skew", (F.col("missing") > 0).alias("had_gaps"),
    )


def categorical_plan(stats: DataFrame, counts: DataFrame, exclude: Sequence[str] = ("class",)) -> DataFrame:
    """The mode when it holds over half of the non-missing values, else a separate 'Missing' category."""
    cats = stats.where((F.col("kind") == P.CATEGORICAL) & ~F.col("feature").isin(*exclude))
    top = P.top_values(counts, 1).select("feature", F.col("value").alias("top_value"), F.col("count").alias("_top"))
    planned = cats.join(top, "feature", "left")
    share = F.try_divide(F.col("_top").cast("double"), F.col("non_missing").cast("double"))
    is_mode = F.coalesce(share > 0.5, F.lit(False))
    return planned.select(
        "feature", "position",
        F.when(is_mode, MODE).otherwise(SPECIAL).alias("method"),
        F.when(is_mode, F.col("top_value")).otherwise(F.lit(SPECIAL_VALUE)).alias("value"),
        "top_value", share.alias("top_share"), (F.col("missing") > 0).alias("had_gaps"),
    )


def fill_values(plan: DataFrame) -> dict[str, object]:
    """The plan as {column: value}; plans hold one row per column, so this is small."""
    return {r["feature"]: r["value"] for r in plan.select("feature", "value").collect()}


def apply_fill(df: DataFrame, numeric: dict[str, float], categorical: dict[str, str]) -> DataFrame:
    """Replace missing cells with the plan's values; text columns with a numeric plan are parsed first.

    Columns without a plan (binary ones among them) pass through unchanged.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in df.columns:
        if name in numeric:
            v = parse_number(name) if isinstance(types[name], T.StringType) else F.col(name).cast("double")
            cols.append(F.coalesce(v, F.lit(numeric[name]).cast("double")).alias(name))
        elif name in categorical:
            cols.append(F.coalesce(F.col(name), F.lit(categorical[name])).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
