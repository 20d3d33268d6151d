"""Column profiling of wide sensor tables.

The table is unpivoted into ``(groups..., feature, position, num, text)``
rows inside the scan (a ``Generate`` pipelined with the partial aggregate),
so every statistic is a grouped aggregate keyed by feature.  Partial
aggregation merges per-feature state map-side, so the shuffle carries a few
rows per feature and task whatever the table size.  ``groups`` lets the same
code profile several batches at once; each batch keeps its own kinds.

Missing means null: callers clean missing tokens and NaN first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from truckwise.functions.columns import parse_number
from truckwise.operators.ordered import exact_quantiles

NUMERIC, CATEGORICAL, BINARY = "numeric", "categorical", "binary"


def unpivot(df: DataFrame, columns: Sequence[str], groups: Sequence[str] = (), keep: Sequence[str] = (),
            only: Sequence[str] | None = None) -> DataFrame:
    """One row per (input row, column): ``feature``, ``position`` (1-based), ``num`` and ``text``.

    ``num`` is the double value, text parsed as a number where it parses;
    ``text`` is the raw text of string columns.  Missing cells are kept with
    both null, so counts of rows per feature stay available.  ``only`` names
    the columns to give rows for; positions stay those in ``columns``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = []
    for i, c in enumerate(columns, start=1):
        if only is not None and c not in only:
            continue
        is_text = isinstance(types[c], T.StringType)
        num = parse_number(c) if is_text else F.col(c).cast("double")
        text = F.col(c) if is_text else F.lit(None).cast("string")
        cells.append(F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"), F.lit(is_text).alias("is_text"),
                              num.alias("num"), text.alias("text")))
    return df.select(*groups, *keep, F.explode(F.array(*cells)).alias("_c")).select(*groups, *keep, "_c.*")


def adjusted_skew(n: Column, g1: Column, lo: Column, hi: Column) -> Column:
    """Bias-adjusted sample skewness sqrt(n(n-1))/(n-2) * g1; null under 3 values, 0 when constant."""
    adj = F.try_divide(F.sqrt(n * (n - 1)), n - 2)
    return F.when(n < 3, F.lit(None).cast("double")).when(lo == hi, F.lit(0.0)).otherwise(g1 * adj)


def column_stats(long: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Per (groups, feature): rows, non-missing count, kind and moments of the numeric values."""
    present = F.col("num").isNotNull() | F.col("text").isNotNull()
    agg = long.groupBy(*groups, "feature", "position", "is_text").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(present).alias("non_missing"),
        F.count("num").alias("n"),
        F.count_if(F.col("num").isNotNull() & ~F.col("num").isin(0.0, 1.0)).alias("_non01"),
        F.avg("num").alias("mean"),
        F.stddev_samp("num").alias("std"),
        F.var_samp("num").alias("variance"),
        F.min("num").alias("min"),
        F.max("num").alias("max"),
        F.skewness("num").alias("_g1"),
    )
    kind = (
        F.when(F.col("is_text") & (F.col("n") < F.col("non_missing")), CATEGORICAL)
        .when(F.col("_non01") == 0, BINARY)
        .otherwise(NUMERIC)
    )
    return agg.select(
        *groups, "feature", "position", "is_text", "rows", "non_missing",
        (F.col("rows") - F.col("non_missing")).alias("missing"), kind.alias("kind"),
        "n", "mean", "std", "variance", "min", "max",
        adjusted_skew(F.col("n"), F.col("_g1"), F.col("min"), F.col("max")).alias("skew"),
    )


def _ranked(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Row number within groups; callers apply it to per-feature tables only (a few dozen rows per group)."""
    w = Window.partitionBy(*[F.col(g) for g in groups]).orderBy(*order) if groups else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def feature_kinds(stats: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    return stats.select(*groups, "feature", F.col("position").cast("int").alias("position"), "kind", "non_missing")


def missing_summary(stats: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    pct = F.lit(100.0) * F.col("missing") / F.col("rows")
    ranked = _ranked(stats, groups, [F.col("missing").desc(), F.col("position")])
    return ranked.select(*groups, "feature", F.col("position").cast("int").alias("position"), "missing",
                         pct.alias("missing_pct"), "rank")


def dataset_overview(stats: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    agg = stats.groupBy(*groups).agg(
        F.max("rows").alias("rows"),
        F.count(F.lit(1)).cast("int").alias("columns"),
        F.count_if(F.col("kind") == NUMERIC).cast("int").alias("numeric"),
        F.count_if(F.col("kind") == CATEGORICAL).cast("int").alias("categorical"),
        F.count_if(F.col("kind") == BINARY).cast("int").alias("binary"),
        F.sum("missing").cast("long").alias("missing_cells"),
    )
    return agg.select(*groups, "rows", "columns", "numeric", "categorical", "binary", "missing_cells",
                      (F.lit(100.0) * F.col("missing_cells") / (F.col("rows") * F.col("columns"))).alias("missing_pct"))


def most_complete(stats: DataFrame, kind: str, n: int | None, groups: Sequence[str] = ()) -> DataFrame:
    """Columns of one kind ranked by non-missing count (ties by position), ranks 1..n."""
    ranked = _ranked(stats.where(F.col("kind") == kind), groups, [F.col("non_missing").desc(), F.col("position")])
    return ranked if n is None else ranked.where(F.col("rank") <= n)


def quartiles(long: DataFrame, chosen: DataFrame, groups: Sequence[str] = (), exact: bool = True) -> DataFrame:
    """q25, q50, q75 of ``num`` for the chosen features (exact, or within 1e-4 rank error)."""
    keys = [*groups, "feature"]
    values = long.join(F.broadcast(chosen.select(*keys)), keys, "left_semi").where(F.col("num").isNotNull())
    if exact:
        q = exact_quantiles(values, keys, "num", [0.25, 0.5, 0.75])
        return q.select(*keys, F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75"))
    q = values.groupBy(*keys).agg(F.percentile_approx("num", [0.25, 0.5, 0.75], 10_000).alias("_q"))
    return q.select(*keys, F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def numeric_summary(long: DataFrame, stats: DataFrame, n: int = 10, groups: Sequence[str] = (),
                    exact: bool = True) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max, skew and missing share of the n most complete numeric columns."""
    # ``chosen`` has at most n rows per group.
    chosen = most_complete(stats, NUMERIC, n, groups)
    q = quartiles(long, chosen, groups, exact)
    keys = [*groups, "feature"]
    out = chosen.join(q, keys, "left")
    return out.select(
        *groups, "feature", "rank", F.col("n").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max", "skew",
        (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("missing_pct"),
    )


def top_numeric(stats: DataFrame, n: int, groups: Sequence[str] = ()) -> DataFrame:
    """The n most complete numeric columns with rank, count, min, max and sample std (no quartiles)."""
    return most_complete(stats, NUMERIC, n, groups).select(
        *groups, "feature", "rank", F.col("n").alias("count"), "min", "max", "std")


def bin_count(n: Column) -> Column:
    """ceil(log2 n) + 1 for n > 1, by counting binary digits: a rounded logarithm can be just above a whole number."""
    return F.length(F.bin(n - 1)) + 1


def histogram(long: DataFrame, summary: DataFrame, top: int = 6, groups: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins, k = ceil(log2 n) + 1, over the ``top`` first columns of ``summary``."""
    keys = [*groups, "feature"]
    k = F.when(F.col("min") == F.col("max"), F.lit(1)).otherwise(
        bin_count(F.col("count")))
    spec = summary.where(F.col("rank") <= top).where(F.col("count") > 0).select(
        *keys, F.col("count").alias("n"), "min", "max", k.alias("k"))
    spec = spec.withColumn("w", (F.col("max") - F.col("min")) / F.col("k"))
    # ``spec`` has at most ``top`` rows per group.
    binned = long.where(F.col("num").isNotNull()).join(F.broadcast(spec), keys, "inner").select(
        *keys, F.least(F.col("k") - 1, F.coalesce(F.floor(F.try_divide(F.col("num") - F.col("min"), F.col("w"))), F.lit(0)))
        .cast("int").alias("bin"),
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    dense = spec.select(*keys, "min", "max", "k", "w", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    out = dense.join(counts, [*keys, "bin"], "left")
    lo = F.col("min") + F.col("bin") * F.col("w")
    hi = F.when(F.col("bin") == F.col("k") - 1, F.col("max")).otherwise(F.col("min") + (F.col("bin") + 1) * F.col("w"))
    return out.select(*keys, F.col("bin").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def density_curve(long: DataFrame, summary: DataFrame, top: int = 6, points: int = 200,
                  groups: Sequence[str] = ()) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth h = s * n^(-1/5), on a grid of ``points``.

    Distinct values are counted first, so each contributes once with its
    multiplicity; each distinct value then adds its kernel at every grid
    point, summed by a grouped aggregate (``top * points`` groups).
    """
    keys = [*groups, "feature"]
    spec = summary.where((F.col("rank") <= top) & (F.col("count") >= 2) & (F.col("std") > 0)).select(
        *keys, F.col("count").alias("n"), "min", "max", F.col("std").alias("s"))
    spec = spec.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    spec = spec.withColumn("lo", F.col("min") - 3 * F.col("h")).withColumn("hi", F.col("max") + 3 * F.col("h"))
    counts = long.where(F.col("num").isNotNull()).groupBy(*keys, "num").agg(F.count(F.lit(1)).alias("c"))
    # ``spec`` has at most ``top`` rows per group.
    joined = counts.join(F.broadcast(spec), keys, "inner")
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    kernel = F.col("c") * F.exp(-F.pow((x - F.col("num")) / F.col("h"), 2) / 2)
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    expanded = joined.select(*keys, "num", "c", "n", "h", "lo", "hi", F.explode(grid).alias("point"))
    return expanded.groupBy(*keys, "point").agg(F.first(x).alias("x"), F.sum(kernel / norm).alias("density")).select(
        *keys, F.col("point").cast("int").alias("point"), "x", "density")


def text_value_counts(long: DataFrame, stats: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count of each exact text value of every categorical column: (groups, feature, position, value, count)."""
    keys = [*groups, "feature"]
    cats = stats.where(F.col("kind") == CATEGORICAL).select(*keys)
    vals = long.where(F.col("is_text") & F.col("text").isNotNull())
    # At most one row per profiled column and group.
    vals = vals.join(F.broadcast(cats), keys, "left_semi")
    return vals.groupBy(*keys, "position", F.col("text").alias("value")).agg(F.count(F.lit(1)).alias("count"))


def top_values(counts: DataFrame, k: int | None, groups: Sequence[str] = ()) -> DataFrame:
    """Values ranked by count (highest first), ties by value in code-point order."""
    w = Window.partitionBy(*groups, "feature").orderBy(F.col("count").desc(), F.col("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def categorical_summary(stats: DataFrame, counts: DataFrame, n: int = 10, groups: Sequence[str] = ()) -> DataFrame:
    keys = [*groups, "feature"]
    chosen = most_complete(stats, CATEGORICAL, n, groups)
    distinct = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct"))
    out = chosen.join(distinct, keys, "left")
    return out.select(*groups, "feature", "rank", "non_missing", F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
                      (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("missing_pct"))


def approx_distinct(long: DataFrame, stats: DataFrame, n: int = 10, groups: Sequence[str] = (), rsd: float = 0.01) -> DataFrame:
    """As ``categorical_summary`` with HyperLogLog++ distinct counts (relative std error ``rsd``)."""
    keys = [*groups, "feature"]
    chosen = most_complete(stats, CATEGORICAL, n, groups)
    vals = long.where(F.col("is_text")).join(F.broadcast(chosen.select(*keys)), keys, "left_semi")
    est = vals.groupBy(*keys).agg(F.approx_count_distinct("text", rsd).alias("distinct"))
    out = chosen.join(est, keys, "left")
    return out.select(*groups, "feature", "rank", "non_missing", F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
                      (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("missing_pct"))


def cardinality_profile(stats: DataFrame, counts: DataFrame, first: int = 3, groups: Sequence[str] = ()) -> DataFrame:
    """Distinct band (high > 100, medium > 10, low) and dominance (> 50% of non-missing) of the first categorical columns."""
    keys = [*groups, "feature"]
    cats = _ranked(stats.where(F.col("kind") == CATEGORICAL), groups, [F.col("position")], "_order")
    cats = cats.where(F.col("_order") <= first)
    distinct = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct"))
    top = top_values(counts, 1, groups).select(*keys, F.col("value").alias("top_value"), F.col("count").alias("_top"))
    out = cats.join(distinct, keys, "left").join(top, keys, "left")
    d = F.coalesce(F.col("distinct"), F.lit(0)).cast("long")
    share = F.try_divide(F.col("_top").cast("double"), F.col("non_missing").cast("double"))
    return out.select(
        *groups, "feature", F.col("position").cast("int").alias("position"), d.alias("distinct"),
        F.when(d > 100, "high").when(d > 10, "medium").otherwise("low").alias("band"),
        "top_value", share.alias("top_share"), F.coalesce(share > 0.5, F.lit(False)).alias("dominant"),
    )


def top_missing(stats: DataFrame, k: int = 5, groups: Sequence[str] = ()) -> DataFrame:
    ranked = _ranked(stats.where(F.col("missing") > 0), groups, [F.col("missing").desc(), F.col("position")])
    return ranked.where(F.col("rank") <= k).select(
        *groups, "feature", "rank", "missing", (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("missing_pct"))


def top_skewed(stats: DataFrame, k: int = 3, groups: Sequence[str] = ()) -> DataFrame:
    cand = stats.where((F.col("kind") == NUMERIC) & F.col("skew").isNotNull())
    ranked = _ranked(cand, groups, [F.abs("skew").desc(), F.col("position")])
    direction = F.when(F.col("skew") > 0, "right").when(F.col("skew") < 0, "left").otherwise("none")
    return ranked.where(F.col("rank") <= k).select(*groups, "feature", "rank", "skew", direction.alias("direction"))


def top_categories(stats: DataFrame, counts: DataFrame, k: int = 5, groups: Sequence[str] = ()) -> DataFrame:
    keys = [*groups, "feature"]
    rows = stats.select(*keys, "rows")
    top = top_values(counts, k, groups).join(rows, keys, "inner")
    return top.select(*groups, "feature", "rank", "value", "count",
                      (F.col("count").cast("double") / F.col("rows")).alias("share"))


def profile_report(stats: DataFrame, counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Overview, worst-missing, most-skewed and cardinality facts as (section, feature, metric, value, detail)."""
    ov = dataset_overview(stats, groups)
    metrics = ["rows", "columns", "numeric", "categorical", "binary", "missing_cells", "missing_pct"]
    overview = ov.select(*groups, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m")).select(
        *groups, F.lit("overview").alias("section"), F.lit(None).cast("string").alias("feature"),
        "m.metric", "m.value", F.lit(None).cast("string").alias("detail"))
    missing = top_missing(stats, 5, groups).select(
        *groups, F.lit("missing").alias("section"), "feature", F.lit("missing_pct").alias("metric"),
        F.col("missing_pct").alias("value"), F.col("rank").cast("string").alias("detail"))
    skew = top_skewed(stats, 3, groups).select(
        *groups, F.lit("skew").alias("section"), "feature", F.lit("skew").alias("metric"),
        F.col("skew").alias("value"), F.col("direction").alias("detail"))
    card = cardinality_profile(stats, counts, 3, groups)
    cardinality = card.select(*groups, "feature", F.explode(F.array(
        F.struct(F.lit("distinct").alias("metric"), F.col("distinct").cast("double").alias("value"), F.col("band").alias("detail")),
        F.struct(F.lit("top_share").alias("metric"), F.col("top_share").alias("value"),
                 F.when(F.col("dominant"), "dominant").otherwise("not dominant").alias("detail")),
    )).alias("m")).select(*groups, F.lit("cardinality").alias("section"), "feature", "m.metric", "m.value", "m.detail")
    return overview.unionByName(missing).unionByName(skew).unionByName(cardinality)
