"""Running totals and exact order statistics without a single-task window.

A window with no partition key runs in one task, and ``percentile`` or
``median`` keep every value of a group in one aggregation buffer.  Both break
on large tables.  The helpers here split each group into value ranges:

1. approximate quantiles of the ordering column give range cut points per
   group (a small sketch per group, merged map-side);
2. each row gets the index of its range, so equal values share a range;
3. per-range totals (``groups x buckets`` rows) give exclusive offsets;
4. a window per (group, range) adds the local running total.

Each window partition holds roughly ``1 / buckets`` of a group's rows; the
bucket count grows with the largest group (one range when every group has
under a million rows, where steps 1-3 are skipped).  A value repeated a
million times is still a single row when callers feed distinct values with
their counts, as every operator here does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BUCKETS = 4096
ROWS_PER_BUCKET = 1_000_000
SKETCH_ACCURACY = 20_000
# Share of a group's rows on either side of a quantile that are looked at one by one; 20 times the sketch's error.
MARGIN = 0.001
# Rows of a sample that finds quantiles' places well enough, and the share for it: 12 times the sample's standard error.
SAMPLE_ROWS = 400_000
SAMPLE_MARGIN = 0.01


def bucket_count(df: DataFrame, groups: Sequence[str]) -> int:
    """Ranges per group so that one range holds at most about a million rows of the largest group."""
    return buckets_for(df.groupBy(*groups).count().agg(F.max("count")).first()[0] or 0)


def buckets_for(largest: int) -> int:
    """The same for a largest group whose row count, or a bound of it, is known."""
    return int(min(MAX_BUCKETS, max(1, -(-largest // ROWS_PER_BUCKET))))


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    buckets: int | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the group whose ``order_col`` is <= this row's.

    Ties are included together (a range frame), so the result does not depend
    on row order.  ``groups`` must name at least one column.  ``buckets``
    defaults to a count sized from the largest group.
    """
    groups = list(groups)
    if not groups:
        raise ValueError("running_totals needs at least one group column")
    if buckets is None:
        buckets = bucket_count(df, groups)
    if buckets <= 1:
        # Every group fits one window partition: no ranges or offsets needed.
        whole = Window.partitionBy(*groups).orderBy(order_col).rangeBetween(Window.unboundedPreceding, 0)
        return df.select("*", *[F.sum(v).over(whole).alias(f"{prefix}{v}") for v in value_cols])
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(*groups).agg(F.percentile_approx(order_col, probs, SKETCH_ACCURACY).alias("_cuts"))
    # One row per group with ``buckets - 1`` cut points: Spark broadcasts it
    # at run time when small, and shuffles otherwise.
    ranged = df.join(cuts, groups, "inner").withColumn(
        "_bucket", F.size(F.filter("_cuts", lambda c: c < F.col(order_col)))
    ).drop("_cuts")
    totals = ranged.groupBy(*groups, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bucket", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols]
    )
    local = Window.partitionBy(*groups, "_bucket").orderBy(order_col).rangeBetween(Window.unboundedPreceding, 0)
    with_local = ranged.select("*", *[F.sum(v).over(local).alias(f"_l_{v}") for v in value_cols])
    out = with_local.join(offsets, [*groups, "_bucket"], "inner")
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"_l_{v}") + F.col(f"_o_{v}")).alias(f"{prefix}{v}") for v in value_cols],
    )


def value_counts(df: DataFrame, groups: Sequence[str], value_col: str, count_col: str = "n") -> DataFrame:
    """Distinct (groups, value) with their row counts; nulls dropped."""
    return df.where(F.col(value_col).isNotNull()).groupBy(*groups, value_col).agg(F.count(F.lit(1)).alias(count_col))


def average_ranks(counts: DataFrame, groups: Sequence[str], value_col: str, count_col: str = "n",
                  buckets: int | None = None) -> DataFrame:
    """Average 1-based rank of each distinct value within its group (ties share the mean position).

    Input: one row per (groups, value) with its count.  Output adds ``rank``
    and ``group_n`` (the group's row count).
    """
    cum = running_totals(counts, groups, value_col, [count_col], buckets)
    below = F.col(f"cum_{count_col}") - F.col(count_col)
    ranked = cum.select(*counts.columns, (below + (F.col(count_col) + F.lit(1)) / F.lit(2.0)).alias("rank"))
    sizes = counts.groupBy(*groups).agg(F.sum(count_col).alias("group_n"))
    return ranked.join(sizes, list(groups), "inner")


def counts_near(long_df: DataFrame, groups: Sequence[str], value_col: str, probs: Sequence[float],
                margin: float = MARGIN, sample: DataFrame | None = None) -> DataFrame:
    """Distinct values near the quantiles with their row counts ``n``; all others as one row per gap between them.

    Such a row holds the gap's least value, and its greatest in ``_top``. Groups that ``sample`` lacks have no gaps.
    """
    values = long_df.where(F.col(value_col).isNotNull()).select(*groups, value_col)
    seen = values if sample is None else sample.where(F.col(value_col).isNotNull())
    ends = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)]
    cuts = seen.groupBy(*groups).agg(F.percentile_approx(value_col, ends, SKETCH_ACCURACY).alias("_cuts"))
    v, c = values.alias("v"), cuts.alias("c")
    value = F.col(f"v.{value_col}")
    near, above = F.lit(False), F.lit(0)
    for i in range(len(probs)):
        low, high = F.col("c._cuts")[2 * i], F.col("c._cuts")[2 * i + 1]
        near = near | ((value >= low) & (value <= high))
        above = above + (value > high).cast("int")
    # One row per group.
    joined = v.join(F.broadcast(c), [F.col(f"v.{g}").eqNullSafe(F.col(f"c.{g}")) for g in groups], "left")
    marked = joined.select(*[F.col(f"v.{g}").alias(g) for g in groups], value.alias(value_col),
                           F.coalesce(above, F.lit(0)).alias("_gap"), F.when(F.coalesce(near, F.lit(True)), value).alias("_near"))
    return marked.groupBy(*groups, "_gap", "_near").agg(
        F.min(value_col).alias(value_col), F.max(value_col).alias("_top"), F.count(F.lit(1)).alias("n")).drop("_gap", "_near")


def exact_quantiles(long_df: DataFrame, groups: Sequence[str], value_col: str, probs: Sequence[float],
                    buckets: int | None = None, sample: DataFrame | None = None) -> DataFrame:
    """Linearly interpolated quantiles at 0-based position ``(n - 1) * p`` per group.

    ``long_df`` holds one row per value (nulls are ignored).  Returns one row
    per group with columns ``q_0, q_1, ...`` in the order of ``probs``.
    ``sample``, some of the same rows, saves a look at all of them to find
    where the quantiles lie; the result is exact with any sample.
    """
    groups = list(groups)
    if not groups:
        raise ValueError("exact_quantiles needs at least one group column")
    # Read for the range count, the running totals, the group sizes and the check below.
    counts = counts_near(long_df, groups, value_col, probs, MARGIN if sample is None else SAMPLE_MARGIN, sample).persist()
    hit = _rows_at(counts, groups, value_col, probs, buckets)
    if not hit.where(F.col("v") < F.col("top")).isEmpty():
        # The sketch or the sample was further off than its margin: count every value.
        counts.unpersist()
        counts = value_counts(long_df, groups, value_col).withColumn("_top", F.col(value_col)).persist()
        hit = _rows_at(counts, groups, value_col, probs, buckets)
    interp = hit.groupBy(*groups, "qi", "pos").agg(
        F.min_by("v", "k").alias("lo_v"), F.max_by("v", "k").alias("hi_v"), F.min("k").alias("lo_k")
    ).select(*groups, "qi", (F.col("lo_v") + (F.col("hi_v") - F.col("lo_v")) * (F.col("pos") - F.col("lo_k"))).alias("q"))
    return interp.groupBy(*groups).pivot("qi", list(range(len(probs)))).agg(F.first("q")).select(
        *groups, *[F.col(str(i)).alias(f"q_{i}") for i in range(len(probs))]
    )


def _rows_at(counts: DataFrame, groups: list[str], value_col: str, probs: Sequence[float], buckets: int | None) -> DataFrame:
    """The counted rows that hold the one or two positions ``k`` beside each quantile."""
    cum = running_totals(counts, groups, value_col, ["n"], buckets)
    sizes = counts.groupBy(*groups).agg(F.sum("n").alias("_size"))
    wanted = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
    targets = sizes.select(*groups, "_size", F.explode(wanted).alias("t")).select(
        *groups, "t.qi", ((F.col("_size") - 1) * F.col("t.p")).alias("pos"))
    targets = targets.select(
        *groups, "qi", "pos", F.explode(F.array_distinct(F.array(F.floor("pos").cast("long"), F.ceil("pos").cast("long")))).alias("k"))
    # Targets hold at most 2 rows per group and quantile; a value's rows sit at
    # 0-based positions [cum_n - n, cum_n).
    t = targets.alias("t")
    c = cum.alias("c")
    cond = [F.col(f"t.{g}").eqNullSafe(F.col(f"c.{g}")) for g in groups]
    cond += [F.col("t.k") >= F.col("c.cum_n") - F.col("c.n"), F.col("t.k") < F.col("c.cum_n")]
    joined = c.join(F.broadcast(t), cond, "inner")
    return joined.select(*[F.col(f"t.{g}").alias(g) for g in groups], "t.qi", "t.pos", "t.k", F.col(f"c.{value_col}").alias("v"),
                         F.col("c._top").alias("top"))
