"""How far the values of many columns have moved between a reference and later periods.

Every distinct value is counted once for the reference and for each period, side by side in one row. Running
totals over these rows are the distribution functions of all sides at once, so one pass in value order gives
every distance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truckwise.operators.ordered import running_totals

REFERENCE = "reference"


def distances(cells: DataFrame, periods: Sequence) -> DataFrame:
    """``feature``, ``period``, ``missing_pct``, ``missing_diff`` and ``distance`` for every feature and period.

    ``cells`` has ``feature``, ``period`` (null for the reference) and the value: ``num``, or ``text`` for features compared as
    categories, both null where it is missing. ``distance`` is the largest gap between the shares of values up to
    any x for numbers, half the sum of differences in share for categories, and null when a side has no values.
    """
    sides = [REFERENCE, *[f"p{i}" for i in range(len(periods))]]
    counted = [F.count_if(F.col("period").isNull()), *[F.count_if(F.col("period") == F.lit(p)) for p in periods]]
    # Read by the totals and by both distances; released once these few rows are known.
    counts = cells.groupBy("feature", "num", "text").agg(*[n.alias(s) for n, s in zip(counted, sides)]).persist()
    present = F.col("num").isNotNull() | F.col("text").isNotNull()
    totals = counts.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in sides],
        *[F.coalesce(F.sum(F.when(present, F.col(s))), F.lit(0)).alias(f"{s}_n") for s in sides])

    def gap(side: str, prefix: str = ""):
        return F.abs(F.try_divide(F.col(prefix + side), F.col(f"{side}_n"))
                     - F.try_divide(F.col(prefix + REFERENCE), F.col(f"{REFERENCE}_n")))

    # One row per feature on the small side.
    small = F.broadcast(totals)
    numbers = running_totals(counts.where("num IS NOT NULL"), ["feature"], "num", sides).join(small, "feature").groupBy(
        "feature").agg(*[F.max(gap(s, "cum_")).alias(s) for s in sides[1:]])
    texts = counts.where("text IS NOT NULL").join(small, "feature").groupBy("feature").agg(
        *[(F.sum(gap(s)) / 2).alias(s) for s in sides[1:]])
    missing = {s: 100 * F.try_divide(F.col(f"{s}_rows") - F.col(f"{s}_n"), F.col(f"{s}_rows")) for s in sides}
    rows = totals.join(numbers.union(texts), "feature", "left").select("feature", F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), missing[s].alias("missing_pct"),
                 (missing[s] - missing[REFERENCE]).alias("missing_diff"), F.col(s).alias("distance"))
        for p, s in zip(periods, sides[1:])])).alias("_c")).select("feature", "_c.*")
    found = cells.sparkSession.createDataFrame(rows.collect(), rows.schema)
    counts.unpersist()
    return found
