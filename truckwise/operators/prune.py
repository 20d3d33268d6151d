"""Greedy removal of one column from each strongly correlated pair.

The walk reads only the ranked pair list, at most n(n-1)/2 rows for the n
columns checked (190 for the default 20), so it runs on the driver; the
statistics it consults come from Spark aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

HIGHER_VARIANCE, FIRST, LOWER_MISSING = "higher_variance", "first", "lower_missing"
STRATEGIES = (HIGHER_VARIANCE, FIRST, LOWER_MISSING)


def choose_drops(pairs: Iterable[tuple[str, str, float]], strategy: str,
                 variance: dict[str, float] | None = None, missing: dict[str, int] | None = None) -> list[tuple[str, str, float]]:
    """Walk pairs strongest first; skip a pair once either side is dropped; return (dropped, kept, r) in order.

    higher_variance keeps the larger sample variance (tie: feature_a);
    first keeps the name that sorts first in code-point order;
    lower_missing keeps the column with fewer gaps (tie: feature_a).
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown keep strategy {strategy!r}; expected one of {STRATEGIES}")
    dropped: list[tuple[str, str, float]] = []
    gone: set[str] = set()
    for a, b, r in pairs:
        if a in gone or b in gone:
            continue
        if strategy == HIGHER_VARIANCE:
            va = (variance or {}).get(a)
            vb = (variance or {}).get(b)
            keep_a = vb is None or (va is not None and va >= vb)
        elif strategy == FIRST:
            keep_a = a <= b
        else:
            keep_a = (missing or {}).get(a, 0) <= (missing or {}).get(b, 0)
        keep, drop = (a, b) if keep_a else (b, a)
        gone.add(drop)
        dropped.append((drop, keep, r))
    return dropped


def drops_frame(spark: SparkSession, drops: list[tuple[str, str, float]]) -> DataFrame:
    rows = [(i + 1, d, k, float(r)) for i, (d, k, r) in enumerate(drops)]
    return spark.createDataFrame(rows, "step int, dropped string, kept string, r double")
