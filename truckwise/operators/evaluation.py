"""Cost-sensitive evaluation of scored decisions.

Every function takes a table with an integer ``label`` (1 = repair needed)
and a double ``score`` (probability of label 1), plus optional grouping
columns such as the model version or the split.  All work is grouped
aggregation: partial aggregates are merged map-side, so no group is ever
gathered into one task, and the rows per group that reach a window are
bounded by the threshold grid.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from truckwise.functions.columns import safe_ratio
from truckwise.operators.ordered import running_totals


@dataclass(frozen=True)
class Costs:
    """Dollar cost of each decision outcome; true negatives are free."""

    tp: int = 25
    fp: int = 10
    fn: int = 500

    def weight_ratio(self) -> float:
        """Weight of a positive row relative to a negative one: FN cost over FP cost."""
        return self.fn / self.fp


DEFAULT_COSTS = Costs()
PUBLISHED_THRESHOLD = 0.021


def default_grid() -> list[float]:
    """Thresholds 0.001 + i * 0.0005 in double arithmetic, i = 0..197."""
    return [0.001 + i * 0.0005 for i in range(198)]


def predict(score: str | Column = "score", threshold: float = 0.5, strict: bool = False) -> Column:
    """1 when the score reaches the threshold (``>=``), or passes it when ``strict`` (``>``)."""
    s = F.col(score) if isinstance(score, str) else score
    hit = s > F.lit(threshold) if strict else s >= F.lit(threshold)
    return F.when(hit, 1).otherwise(0)


def cost_expr(tp: Column, fp: Column, fn: Column, costs: Costs = DEFAULT_COSTS) -> Column:
    return F.lit(costs.tp) * tp + F.lit(costs.fp) * fp + F.lit(costs.fn) * fn


def outcome_counts(df: DataFrame, groups: Sequence[str], prediction: str | Column = "prediction") -> DataFrame:
    """tp, fp, fn, tn per group, as one aggregate pass."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    y = F.col("label")
    return df.groupBy(*groups).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def decision_cost(df: DataFrame, groups: Sequence[str], threshold: float = 0.5, strict: bool = True,
                  costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Counts and total cost of the decisions ``score > threshold`` (or ``>=`` when not strict)."""
    counts = outcome_counts(df, groups, predict("score", threshold, strict))
    return counts.select(*groups, "tp", "fp", "fn", "tn",
                         cost_expr(F.col("tp"), F.col("fp"), F.col("fn"), costs).cast("long").alias("cost"))


def confusion_matrix(df: DataFrame, groups: Sequence[str], threshold: float) -> DataFrame:
    """Four rows per group, (actual, predicted) in {0, 1} x {0, 1}, zero cells included."""
    counts = outcome_counts(df, groups, predict("score", threshold))
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("count")),
    )
    return counts.select(*groups, F.explode(cells).alias("c")).select(*groups, "c.actual", "c.predicted", "c.count")


def accuracy(df: DataFrame, groups: Sequence[str], threshold: float) -> DataFrame:
    counts = outcome_counts(df, groups, predict("score", threshold))
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return counts.select(*groups, rows.alias("rows"), safe_ratio(F.col("tp") + F.col("tn"), rows).alias("accuracy"))


def _prf(correct: Column, predicted: Column, actual: Column):
    p = safe_ratio(correct, predicted)
    r = safe_ratio(correct, actual)
    f1 = safe_ratio(F.lit(2.0) * p * r, p + r)
    return p, r, f1


def classification_report(df: DataFrame, groups: Sequence[str], threshold: float) -> DataFrame:
    """Precision, recall, F1 and support for classes '0' and '1', with macro and weighted means."""
    c = outcome_counts(df, groups, predict("score", threshold))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1, f1 = _prf(tp, tp + fp, tp + fn)
    p0, r0, f0 = _prf(tn, tn + fn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1

    def wmean(a: Column, b: Column) -> Column:
        return safe_ratio(a * s0 + b * s1, n)

    rows = F.array(
        F.struct(F.lit("0").alias("class"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("class"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("macro avg").alias("class"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"),
                 ((f0 + f1) / 2).alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), wmean(p0, p1).alias("precision"), wmean(r0, r1).alias("recall"),
                 wmean(f0, f1).alias("f1"), n.alias("support")),
    )
    return c.select(*groups, F.explode(rows).alias("r")).select(*groups, "r.*")


def score_counts(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """One row per (group, distinct score) with its positive and negative counts."""
    return df.groupBy(*groups, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"),
    )


def _with_group_totals(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return counts.join(totals, list(groups), "inner")


def roc_curve(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Point 0 at the origin, then one point per distinct score in falling order.

    Rates at score s count rows with score >= s.  Running totals come from
    ``running_totals`` over distinct scores, never from one global window.
    """
    counts = score_counts(df, groups).withColumn("one", F.lit(1))
    cum = running_totals(counts, groups, "score", ["pos", "neg", "one"])
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("one").alias("D"))
    cum = cum.join(totals, list(groups), "inner")
    # Rows with score >= s = all rows - rows with score < s; the point number
    # is the count of distinct scores >= s.
    pos_ge = F.col("P") - (F.col("cum_pos") - F.col("pos"))
    neg_ge = F.col("N") - (F.col("cum_neg") - F.col("neg"))
    points = cum.select(
        *groups, (F.col("D") - F.col("cum_one") + 1).cast("int").alias("point"), F.col("score").alias("threshold"),
        F.try_divide(neg_ge.cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(pos_ge.cast("double"), F.col("P").cast("double")).alias("tpr"),
    )
    origin = counts.select(*groups).distinct().select(
        *groups, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(points)


def roc_auc(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Exact Mann-Whitney area: (pairs ranked right + half the tied pairs) / (P * N)."""
    counts = score_counts(df, groups)
    cum = _with_group_totals(running_totals(counts, groups, "score", ["pos"]), groups)
    # Negatives at s beat every positive above s, and tie with positives at s.
    pos_above = F.col("P") - F.col("cum_pos")
    term = F.col("neg").cast("double") * (pos_above.cast("double") + F.lit(0.5) * F.col("pos"))
    agg = cum.groupBy(*groups).agg(F.first("P").alias("positives"), F.first("N").alias("negatives"), F.sum(term).alias("_w"))
    return agg.select(
        *groups, "positives", "negatives",
        F.try_divide(F.col("_w"), F.col("positives").cast("double") * F.col("negatives")).alias("auc"),
    )


def approx_roc_auc(df: DataFrame, groups: Sequence[str], bins: int = 1000) -> DataFrame:
    """Area under the ROC curve from score ranges, within 0.5 * (1 / bins + 2e-4).

    Ranges are cut at approximate quantiles of each group's negative scores,
    and scores equal to a cut point get a range of their own.  A positive and
    a negative in the same range count as a tie, so the error is at most half
    the largest share of negatives in one range.
    """
    probs = [i / bins for i in range(1, bins)]
    cuts = df.where(F.col("label") != 1).groupBy(*groups).agg(
        F.percentile_approx("score", probs, 10_000).alias("_cuts"))
    ranged = df.join(cuts, list(groups), "left").withColumn(
        "score",
        F.coalesce(
            F.lit(2) * F.size(F.filter("_cuts", lambda c: c < F.col("score")))
            + F.when(F.array_contains("_cuts", F.col("score")), 1).otherwise(0),
            F.lit(0),
        ).cast("double"),
    ).drop("_cuts")
    counts = score_counts(ranged, groups)
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # At most 2 * bins ranges per group: a window over them is small.
    w = Window.partitionBy(*groups).orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.select("*", F.coalesce(F.sum("pos").over(w), F.lit(0)).alias("pos_above")).join(totals, list(groups))
    term = F.col("neg").cast("double") * (F.col("pos_above") + F.lit(0.5) * F.col("pos"))
    agg = cum.groupBy(*groups).agg(F.first("P").alias("positives"), F.first("N").alias("negatives"), F.sum(term).alias("_w"))
    return agg.select(*groups, "positives", "negatives",
                      F.try_divide(F.col("_w"), F.col("positives").cast("double") * F.col("negatives")).alias("auc"))


def _arithmetic(grid: Sequence[float]) -> tuple[float, float] | None:
    """(start, step) when ``grid[i] == start + i * step`` exactly in double arithmetic."""
    if len(grid) < 2:
        return None
    start, step = grid[0], grid[1] - grid[0]
    for i, t in enumerate(grid):
        if start + i * step != t:
            step = None
            break
    if step is None:
        # The usual way to write such a grid: start + i * step with a round step.
        step = round(grid[1] - grid[0], 12)
        if any(start + i * step != t for i, t in enumerate(grid)):
            return None
    return start, step


def grid_reach(score: Column, grid: Sequence[float]) -> Column:
    """How many grid thresholds are <= score (the grid sorted ascending); 0 for a null score.

    Arithmetic grids get an index from one division, corrected by comparing
    with the two neighbouring grid values computed exactly as the grid was;
    other grids compare against every value.
    """
    ar = _arithmetic(grid)
    if ar is None:
        grid_arr = F.array(*[F.lit(t) for t in grid])
        return F.coalesce(F.size(F.filter(grid_arr, lambda t: t <= score)), F.lit(0))
    start, step = ar
    n = len(grid)

    def t(i: Column) -> Column:
        return F.lit(start) + i.cast("double") * F.lit(step)

    k = F.least(F.greatest(F.floor((score - F.lit(start)) / F.lit(step)), F.lit(-1)), F.lit(n - 1)).cast("int")
    up = F.when((k + 1 <= n - 1) & (t(k + 1) <= score), 1).otherwise(0)
    down = F.when((k >= 0) & (t(k) > score), -1).otherwise(0)
    return F.coalesce((k + 1 + up + down).cast("int"), F.lit(0))


def cost_curve(df: DataFrame, groups: Sequence[str], grid: Sequence[float] | None = None,
               costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Counts and cost at every grid threshold (``score >= t``), one pass over the scores.

    Each score is reduced to how many grid points it reaches; counts per
    (group, reached) are at most ``len(grid) + 1`` rows per group, and a
    suffix sum over them gives the counts at every threshold.
    """
    grid = sorted(default_grid() if grid is None else [float(t) for t in grid])
    if not groups:
        one = cost_curve(df.withColumn("_all", F.lit(1)), ["_all"], grid, costs)
        return one.drop("_all")
    g = len(grid)
    grid_arr = F.array(*[F.lit(t) for t in grid])
    reached = df.select(*groups, "label", grid_reach(F.col("score"), grid).alias("reached"))
    counts = reached.groupBy(*groups, "reached").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg"))
    dense = counts.select(*groups).distinct().select(*groups, F.explode(F.sequence(F.lit(0), F.lit(g))).alias("reached"))
    dense = dense.join(counts, [*groups, "reached"], "left").na.fill(0, ["pos", "neg"])
    totals = Window.partitionBy(*groups)
    suffix = Window.partitionBy(*groups).orderBy(F.col("reached").desc()).rowsBetween(Window.unboundedPreceding, 0)
    at = dense.select(
        *groups, (F.col("reached") - 1).alias("grid_index"),
        F.sum("pos").over(suffix).alias("tp"), F.sum("neg").over(suffix).alias("fp"),
        F.sum("pos").over(totals).alias("P"), F.sum("neg").over(totals).alias("N"),
    ).where(F.col("grid_index") >= 0)
    thresholds = F.element_at(grid_arr, (F.col("grid_index") + 1).cast("int"))
    return at.select(
        *groups, F.col("grid_index").cast("int").alias("grid_index"), thresholds.alias("threshold"),
        F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
        (F.col("P") - F.col("tp")).cast("long").alias("fn"), (F.col("N") - F.col("fp")).cast("long").alias("tn"),
        cost_expr(F.col("tp"), F.col("fp"), F.col("P") - F.col("tp"), costs).cast("long").alias("cost"),
    )


def cheapest_threshold(curve: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The lowest-cost grid row per group, ties to the smallest grid index."""
    w = Window.partitionBy(*groups).orderBy("cost", "grid_index")
    return curve.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def summary_metrics(counts: DataFrame) -> list[Column]:
    """Accuracy and class-1 precision, recall and F1 from tp/fp/fn/tn columns."""
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p, r, f1 = _prf(tp, tp + fp, tp + fn)
    return [safe_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"), p.alias("precision"), r.alias("recall"), f1.alias("f1")]
