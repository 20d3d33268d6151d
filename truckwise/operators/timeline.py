"""What was known before each event: running state along the histories of many keys.

Rows of several tables become events on one timeline, and every event gets the state that the
earlier events of its key left behind: the last known value of a column, a sum or a maximum. A window does
this for keys of ordinary size. A busy key, say a test rig with a third of all rows, would fill one task; its
history is cut into pieces of time, each piece gets its own window, and the state at the end of each piece is
carried into the next ones.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAST, SUM, MAX = "last", "sum", "max"
PIECE_ROWS = 1_000_000
MAX_PIECES = 4096


def _time_cuts(events: DataFrame, keys: Sequence[str], at: str, piece_rows: int) -> DataFrame | None:
    """``keys`` and ``_cuts`` of the keys with more than ``piece_rows`` events; None without any.

    There are about as many cut points as rows / ``piece_rows``. They go through the driver, so that every use
    of them sees the same ones.
    """
    spark = events.sparkSession
    busy = events.groupBy(*keys).count().where(F.col("count") > piece_rows).collect()
    if not busy:
        return None
    found = spark.createDataFrame(busy)
    pieces = min(MAX_PIECES, math.ceil(max(row["count"] for row in busy) / piece_rows))
    shares = [i / pieces for i in range(1, pieces)]
    # A key with fewer rows than the busiest needs every second, third ... cut only.
    step = F.greatest(F.lit(1), F.floor(F.lit(pieces * piece_rows) / F.col("count")))
    cuts = (events.join(F.broadcast(found), list(keys)).groupBy(*keys, "count")
            .agg(F.percentile_approx(at, shares, 10 * pieces).alias("_all"))
            .select(*keys, F.array_distinct(F.filter("_all", lambda cut, i: (i + 1) % step == 0)).alias("_cuts")))
    return spark.createDataFrame(cuts.collect(), cuts.schema)


def _within(kind: str, column: str, window) -> Column:
    return F.last(column, ignorenulls=True).over(window) if kind == LAST else getattr(F, kind)(column).over(window)


def _carried_on(kind: str, before: Column, here: Column) -> Column:
    """State left by earlier pieces, continued by the rows of this one."""
    if kind == LAST:
        return F.coalesce(here, before)
    if kind == MAX:
        return F.greatest(before, here)
    return F.coalesce(before + here, before, here)


def state_before(events: DataFrame, keys: Sequence[str], order: Sequence[str], state: Mapping[str, tuple[str, str]],
                 piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``events`` with the state of their key before each of them.

    ``order`` names columns that order a key's events, the first of them a timestamp. ``state`` gives for every new
    column its kind (``LAST`` value that is not null, ``SUM`` or ``MAX``) and the column it follows. It is null before the
    first such value. Equal values of ``order`` have no defined order among them.
    """
    at = "_at"
    events = events.withColumn(at, F.unix_micros(order[0]))
    cuts = _time_cuts(events, keys, at, piece_rows)
    first = Window.unboundedPreceding
    if cuts is None:
        window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(first, -1)
        return events.select("*", *[_within(kind, column, window).alias(name)
                                    for name, (kind, column) in state.items()]).drop(at)
    # Null for the keys that are not cut.
    piece = F.size(F.filter("_cuts", lambda cut: cut < F.col(at)))
    dealt = events.join(F.broadcast(cuts), list(keys), "left").withColumn(
        "_piece", F.when(F.col("_cuts").isNotNull(), piece)).drop("_cuts")
    window = Window.partitionBy(*keys, "_piece").orderBy(*order).rowsBetween(first, -1)
    here = dealt.select("*", *[_within(kind, column, window).alias(name) for name, (kind, column) in state.items()])
    ends = dealt.where("_piece IS NOT NULL").groupBy(*keys, "_piece").agg(*[
        (F.max_by(column, F.when(F.col(column).isNotNull(), F.struct(*order))) if kind == LAST
         else getattr(F, kind)(column)).alias(name) for name, (kind, column) in state.items()])
    pieces = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(first, -1)
    # One row per piece: far fewer than events.
    before = ends.select(*keys, "_piece", *[_within(kind, name, pieces).alias(f"_before_{name}")
                                            for name, (kind, _) in state.items()])
    joined = here.join(F.broadcast(before), [*keys, "_piece"], "left")
    return joined.select(*[c for c in events.columns if c != at], *[
        _carried_on(kind, F.col(f"_before_{name}"), F.col(name)).alias(name) for name, (kind, _) in state.items()])
