"""Pairwise Pearson and Spearman correlation over each pair's complete rows.

Pearson needs six sums per pair. Each task gets them for all pairs at once, as
products of its matrix of values and its matrix of presence flags, and Spark
adds up the tasks' results: columns x columns rows per task, whatever its size.

Spearman ranks within each pair's rows, so a value has another rank beside
every column that misses other rows. Rows are taken in blocks. Each column of
a block is sorted and cut into ranges of values; all blocks' pieces of a range
meet in one task, which finds the ranks of every value beside every pattern of
missing rows. The ranks go back to their block, where the same kind of matrix
product adds them up. A piece holds its values in ascending order, so its ranks
are sent as small steps, and a value costs a few bytes for each pattern.

Missing are nulls and NaN.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from truckwise.functions.columns import as_number, null_nan
from truckwise.operators.ordered import buckets_for
from truckwise.session import ship_by_value

# Tasks add up matrices in Python workers; send this module's code with them.
ship_by_value(sys.modules[__name__])

PAIR = ["feature_a", "feature_b"]
SUMS = ["n", "x", "xx", "xy"]
# Rows ranked together in a task; a place among them fits 16 bits.
BLOCK_ROWS = 32_768
# Sampled rows per range when choosing where ranges end.
CUT_ROWS = 2_000


def pearson(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """r = sample covariance / (sample std a * sample std b); null under 2 rows or with a constant side."""
    values = _values(df, columns)
    if len(columns) < 2:
        return _pairs_frame(df, columns, {}, None)
    # Sums around each column's mean lose no digits to a large offset.
    means = values.agg(*[F.avg(c) for c in values.columns]).first()
    s = pair_sums(values, [m or 0.0 for m in means])

    def r(a: int, b: int) -> float | None:
        n = s["n"][a, b]
        if n < 2 or s["low"][a, b] == s["high"][a, b] or s["low"][b, a] == s["high"][b, a]:
            return None
        xa, xb = s["x"][a, b], s["x"][b, a]
        return _ratio(s["xy"][a, b] - xa * xb / n, s["xx"][a, b] - xa * xa / n, s["xx"][b, a] - xb * xb / n)

    return _pairs_frame(df, columns, s, r)


def spearman(df: DataFrame, columns: Sequence[str], key: str | None = None) -> DataFrame:
    """Pearson correlation of average ranks taken within each pair's complete rows.

    ``key`` names a column that is unique in ``df``. Rows are put in its order, or in that of their values without
    one, so that a task that runs again makes the same blocks.
    """
    if len(columns) < 2:
        return _pairs_frame(df, columns, {}, None)
    values = _values(df, columns, key)
    names = values.columns[-len(columns):]
    cuts = _cuts(values.select(*names))
    held = _held(values.select(*names), cuts)
    present = held.sum(axis=1)
    # Columns present in the same rows share a pattern; the first of them stands for it.
    size = np.diag(present)
    first = ((present == size[:, None]) & (present == size[None, :])).argmax(axis=1)
    patterns = sorted(set(first.tolist()))
    pattern_of = np.searchsorted(patterns, first)
    ordered = values.sortWithinPartitions(*([values.columns[0]] if key else names)).select(*names)
    ranked = _ranked(_sent(ordered, cuts, patterns), pattern_of)
    # Twice the rows that earlier ranges hold, per column, range and pattern.
    before = 2 * (held.cumsum(axis=1) - held)[:, :, patterns]
    s = _rank_sums(ranked, before, pattern_of, present)
    return _pairs_frame(df, columns, {"n": present}, lambda a, b: _ratio(s["xy"][a, b], s["xx"][a, b], s["xx"][b, a]))


def _cuts(values: DataFrame) -> list[np.ndarray]:
    """Per column the values that end its ranges. A sample gives them: they decide how even the ranges are, no result."""
    rows = values.count()
    ranges = buckets_for(rows)
    if ranges == 1:
        return [np.empty(0)] * len(values.columns)
    sample = values.sample(min(1.0, CUT_ROWS * ranges / rows), seed=1)
    found = sample.approxQuantile(values.columns, [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    return [np.unique(np.array(c, float)) for c in found]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)


def _held(values: DataFrame, cuts: list[np.ndarray]) -> np.ndarray:
    """Per column a, range of its values and column b: the number of rows that hold both."""
    p, ranges = len(cuts), 1 + max(map(len, cuts))

    def task(batches):
        total = np.zeros((p, ranges, p))
        for batch in batches:
            x = _matrix(batch)
            there = ~np.isnan(x)
            flags = there.astype(np.float32)  # whole numbers up to 2 ** 24, more than the rows of a batch
            for a in range(p):
                part = np.where(there[:, a], np.searchsorted(cuts[a], x[:, a]), ranges)
                total[a] += (np.arange(ranges)[:, None] == part).astype(np.float32) @ flags
        yield _cells({"n": total})

    return _added(values, task, (p, ranges, p), ["n"], [])["n"]


def _packed(array: np.ndarray) -> bytes:
    """The array's bytes, the first of every item, then the second and so on, compressed."""
    return pa.compress(array.reshape(-1, 1).view(np.uint8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, dtype, items: int) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    plain = np.frombuffer(pa.decompress(data, items * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(plain.reshape(width, items).T).view(dtype).ravel()


def _sent(values: DataFrame, cuts: list[np.ndarray], patterns: list[int]) -> DataFrame:
    """Blocks of rows, cut up by column and range: places in the block by ascending value, the values, and for each
    pattern whether the row belongs to it."""
    schema = pa.schema([("block", pa.int64()), ("col", pa.int32()), ("part", pa.int32()), ("items", pa.int32()),
                        ("places", pa.binary()), ("sorted", pa.binary()), ("held", pa.binary())])

    def task(batches):
        block = TaskContext.get().partitionId() << 32
        for x in _blocks(batches):
            there = ~np.isnan(x)
            held = np.packbits(there[:, patterns], axis=1)
            out = []
            for a, ends in enumerate(cuts):
                places = np.flatnonzero(there[:, a])
                places = places[np.argsort(x[places, a], kind="stable")]
                bounds = [0, *np.searchsorted(x[places, a], ends, side="right"), len(places)]
                for part, (low, high) in enumerate(zip(bounds, bounds[1:])):
                    if low < high:
                        own = places[low:high]
                        out.append((block, a, part, high - low, _packed(own.astype(np.uint16)), _packed(x[own, a]),
                                    _packed(held[own].T.ravel())))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
            block += 1

    return values.mapInArrow(task, "block long, col int, part int, items int, places binary, sorted binary, held binary")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The rows in matrices of BLOCK_ROWS, the last one smaller."""
    waiting, rows = [], 0
    for batch in batches:
        x = _matrix(batch)
        while rows + len(x) >= BLOCK_ROWS:
            yield np.concatenate([*waiting, x[:BLOCK_ROWS - rows]])
            x, waiting, rows = x[BLOCK_ROWS - rows:], [], 0
        waiting.append(x)
        rows += len(x)
    if rows:
        yield np.concatenate(waiting)


def _ranked(sent: DataFrame, pattern_of: np.ndarray) -> DataFrame:
    """For each piece of a block, the steps between its values' ranks within the range, twice as large to be whole.

    The column's own pattern holds every value, so its steps are the largest; the others are given by what they lack.
    """
    patterns = int(pattern_of.max()) + 1
    width = -(-patterns // 8)

    def task(table: pa.Table) -> pa.Table:
        items = table["items"].to_numpy()
        values = np.concatenate([_unpacked(v.as_py(), float, n) for v, n in zip(table["sorted"], items)])
        held = np.concatenate([_unpacked(h.as_py(), np.uint8, n * width).reshape(width, n)
                               for h, n in zip(table["held"], items)], axis=1)
        order = np.argsort(values, kind="stable")
        values = values[order]
        new = np.r_[True, values[1:] != values[:-1]]
        starts, ends = np.flatnonzero(new), np.r_[np.flatnonzero(new)[1:], len(values)]
        tie = np.empty(len(values), np.int64)
        tie[order] = np.cumsum(new) - 1
        pieces = np.r_[0, np.cumsum(items)]
        steps = np.empty((patterns, len(values)), np.uint32)
        for k in range(patterns):
            total = np.r_[0, np.cumsum((held[k // 8] >> (7 - k % 8) & 1)[order], dtype=np.int64)]
            # The mean place of a tie is half of: the rows below it, those up to its end, and 1.
            twice = (total[starts] + total[ends] + 1)[tie]
            steps[k] = np.diff(twice, prepend=0)
            steps[k, pieces[:-1]] = twice[pieces[:-1]]
        own = pattern_of[table["col"][0].as_py()]
        steps[np.arange(patterns) != own] = steps[own] - steps[np.arange(patterns) != own]
        packed = [_packed(steps[:, low:high].ravel()) for low, high in zip(pieces, pieces[1:])]
        return table.select(["block", "col", "part", "items", "places"]).append_column("steps", pa.array(packed, pa.binary()))

    return sent.groupBy("col", "part").applyInArrow(
        task, "block long, col int, part int, items int, places binary, steps binary")


def _values(df: DataFrame, columns: Sequence[str], key: str | None = None) -> DataFrame:
    """The columns as numbers under plain names, after the key."""
    keys = [] if key is None else [F.col(key).alias("key")]
    return df.select(*keys, *[null_nan(as_number(df, c).cast("double")).alias(f"v{i}") for i, c in enumerate(columns)])


def _ratio(xy: float, xx: float, yy: float) -> float | None:
    return float(xy / np.sqrt(xx) / np.sqrt(yy)) if xx > 0 and yy > 0 else None


def _pairs_frame(df: DataFrame, columns: Sequence[str], sums: dict, r) -> DataFrame:
    """Every pair a < b in list order with its number of complete rows."""
    rows = [(columns[a], columns[b], int(sums["n"][a, b]), r(a, b))
            for a in range(len(columns)) for b in range(a + 1, len(columns))]
    return df.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, n long, r double")


def pair_sums(values: DataFrame, shift: Sequence[float]) -> dict[str, np.ndarray]:
    """Per ordered pair (a, b), over the rows holding both: count, sums of a, a * a and a * b, least and greatest a.

    Sums are taken after subtracting ``shift``.
    """
    p = len(shift)

    def task(batches):
        total = {name: np.zeros((p, p)) for name in SUMS}
        low, high = np.full((p, p), np.inf), np.full((p, p), -np.inf)
        for batch in batches:
            x = _matrix(batch)
            there = ~np.isnan(x)
            flags, moved = there.astype(float), np.where(there, x - shift, 0.0)
            total["n"] += flags.T @ flags
            total["x"] += moved.T @ flags
            total["xx"] += (moved * moved).T @ flags
            total["xy"] += moved.T @ moved
            for b in range(p):
                beside = x[there[:, b]]
                low[:, b] = np.fmin(low[:, b], np.fmin.reduce(beside, axis=0, initial=np.inf))
                high[:, b] = np.fmax(high[:, b], np.fmax.reduce(beside, axis=0, initial=-np.inf))
        yield _cells(total | {"low": low, "high": high})

    return _added(values, task, (p, p), SUMS, ["low", "high"])


def _rank_sums(ranked: DataFrame, before: np.ndarray, pattern_of: np.ndarray, present: np.ndarray) -> dict[str, np.ndarray]:
    """Per ordered pair (a, b): sums of squared ranks of a, and of the products of both ranks, each less its mean."""
    p, patterns = len(pattern_of), before.shape[2]

    def task(table: pa.Table) -> pa.Table:
        ranks, there = np.zeros((p, patterns, BLOCK_ROWS)), np.zeros((p, BLOCK_ROWS))
        for row in table.to_pylist():
            a, n = row["col"], row["items"]
            places = _unpacked(row["places"], np.uint16, n)
            steps = _unpacked(row["steps"], np.uint32, n * patterns).reshape(patterns, n)
            others = np.arange(patterns) != pattern_of[a]
            steps[others] = steps[pattern_of[a]] - steps[others]
            ranks[a][:, places] = np.cumsum(steps, axis=1, dtype=np.int64) + before[a, row["part"]][:, None]
            there[a, places] = 1.0
        total = {name: np.zeros((p, p)) for name in ("xx", "xy")}
        for a in range(p):
            for b in range(a, p):
                both, mean = there[a] * there[b], present[a, b] + 1
                own, other = ((ranks[i, pattern_of[j]] - mean) * both for i, j in ((a, b), (b, a)))
                total["xx"][a, b], total["xx"][b, a] = own @ own, other @ other
                total["xy"][a, b] = total["xy"][b, a] = own @ other
        return pa.Table.from_batches([_cells(total)])

    return _summed(ranked.groupBy("block").applyInArrow(task, "cell int, xx double, xy double"), (p, p), ["xx", "xy"])


def _cells(matrices: dict[str, np.ndarray]) -> pa.RecordBatch:
    size = next(iter(matrices.values())).size
    return pa.RecordBatch.from_pydict(
        {"cell": np.arange(size, dtype=np.int32)} | {name: m.ravel() for name, m in matrices.items()})


def _added(df: DataFrame, task, shape: tuple[int, ...], sums: Sequence[str], bounds: Sequence[str]) -> dict[str, np.ndarray]:
    """Run ``task`` on every partition and add up its arrays."""
    parts = df.mapInArrow(task, ", ".join(["cell int", *[f"{n} double" for n in [*sums, *bounds]]]))
    return _summed(parts, shape, sums, bounds)


def _summed(parts: DataFrame, shape: tuple[int, ...], sums: Sequence[str], bounds: Sequence[str] = ()) -> dict[str, np.ndarray]:
    """Add up arrays, or take the bounds of them; one row per cell of ``shape`` reaches the driver."""
    names = [*sums, *bounds]
    best = [(F.min if n == "low" else F.max)(n).alias(n) for n in bounds]
    out = {n: np.zeros(int(np.prod(shape))) for n in names}
    for row in parts.groupBy("cell").agg(*[F.sum(n).alias(n) for n in sums], *best).collect():
        for n in names:
            out[n][row["cell"]] = row[n]
    return {n: m.reshape(shape) for n, m in out.items()}


def strong_pairs(corr: DataFrame, positions: dict[str, int], threshold: float = 0.7) -> DataFrame:
    """Pairs with |r| >= threshold, rank 1 = strongest, ties by the positions of a then b."""
    spark = corr.sparkSession
    pos = spark.createDataFrame(list(positions.items()), "feature string, position int")
    pa = pos.select(F.col("feature").alias("feature_a"), F.col("position").alias("_pa"))
    pb = pos.select(F.col("feature").alias("feature_b"), F.col("position").alias("_pb"))
    strong = corr.where(F.col("r").isNotNull() & (F.abs("r") >= threshold)).join(pa, "feature_a").join(pb, "feature_b")
    # At most n(n-1)/2 rows for n chosen columns.
    w = Window.orderBy(F.abs("r").desc(), "_pa", "_pb")
    return strong.select(*PAIR, "r", F.row_number().over(w).cast("int").alias("rank"))
