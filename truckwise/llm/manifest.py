"""A Merkle manifest of a dataset: one root digest, and for every document the proof that it belongs to it.

Documents of one language form a binary tree in the order of ``doc_id``; the
languages' roots form another one above. The trees are computed by time-forward
processing. Nodes are labelled by level and place; a node sends its digest
ahead to its parent through a queue ordered by label, so every node finds its
children's digests waiting when its turn comes. The queue is external: trees are
cut into blocks of neighbouring nodes, a block's queue lives in the
task that works on it, and what leaves a block waits in a stored table for the
blocks above. A sweep over the labels in reverse then hands every node the part
of the proof that lies above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from truckwise.llm.common import ship_package, stored

BLOCK = 4096
LEFT, RIGHT = "L", "R"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(fields: Sequence[str | Column] = FIELDS) -> Column:
    """SHA-256 of a row's fields in hex: each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def numbered(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``df`` with ``place``, counted from 0 among rows equal in ``keys``, and their number ``size``.

    Rows are sorted in ranges. Only the number of rows per range and key is summed up in order, so
    no task sees more of a key than its range.
    """
    ranges = stored(df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
                    .withColumn("range", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy(*keys, "range").agg(F.count("*").alias("n"), F.min("row").alias("first")).select(
        *[F.col(k).alias(f"{k}_") for k in keys], F.col("range").alias("range_"), "first",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("size"))
    same = F.col("range") == F.col("range_")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"{k}_"))
    return ranges.join(counts, same).select(
        *df.columns, (F.col("row") - F.col("first") + F.col("before")).alias("place"), "size")


def levels_above(size: int, block: int) -> int:
    """Levels from a block's nodes to the node above them all, or to the tree's root if that is nearer."""
    return (min(size, block) - 1).bit_length()


def sweep_up(digests: list[str], levels: int) -> dict[tuple[int, int], str]:
    """Digests of all nodes up to ``levels``, by (level, place) in this order."""
    queue = [((0, place), 0, found) for place, found in enumerate(digests)]
    heapify(queue)
    done: dict[tuple[int, int], str] = {}
    while queue:
        label = level, place = queue[0][0]
        parts = []
        while queue and queue[0][0] == label:
            parts.append(heappop(queue)[2])
        done[label] = digest(*parts) if level else parts[0]
        if level < levels:
            heappush(queue, ((level + 1, place // 2), place, done[label]))
    return done


def sweep_down(done: dict[tuple[int, int], str], levels: int, above: list[str]) -> list[list[str]]:
    """The proofs of the nodes of level 0, given the proof of the node above them all."""
    proofs = {(levels, 0): above}
    for level, place in reversed(done):
        if level < levels:
            sibling = done.get((level, place ^ 1))
            step = "" if sibling is None else (LEFT if place & 1 else RIGHT) + sibling
            proofs[level, place] = [step, *proofs[level + 1, place // 2]]
    return [proofs[0, place] for place in range(sum(level == 0 for level, _ in done))]


def prove(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame], length: int) -> DataFrame:
    """``nodes`` with their ``proof`` and the ``top`` and ``root`` above them.

    ``nodes`` has ``tree``, ``place``, ``size`` (nodes of the tree) and ``digest``; other columns stay.
    ``finish`` gets one such row per tree, for its root, and adds the same three columns. Blocks have
    ``length`` nodes, a power of two.
    """
    ship_package(nodes.sparkSession)
    block = F.floor(F.col("place") / length).alias("block")

    def up(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table["size"][0].as_py()
        levels = levels_above(size, length)
        top = sweep_up(table["digest"].to_pylist(), levels)[levels, 0]
        return pa.table({"tree": table["tree"][:1], "place": [table["place"][0].as_py() // length],
                         "size": [-(-size // length)], "digest": [top]})

    def down(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        levels = levels_above(table["size"][0].as_py(), length)
        done = sweep_up(table["digest"].to_pylist(), levels)
        proofs = sweep_down(done, levels, above["proof"][0].as_py())
        return (table.append_column("proof", pa.array(proofs, pa.list_(pa.string())))
                .append_column("top", pa.array(above["top"].to_pylist() * len(table), pa.string()))
                .append_column("root", pa.array(above["root"].to_pylist() * len(table), pa.string())))

    blocks = stored(nodes.select("tree", "place", "size", "digest").groupBy("tree", block).applyInArrow(
        up, "tree string, place long, size long, digest string"))
    above = finish(blocks) if blocks.where("size > 1").isEmpty() else prove(blocks, finish, length)
    above = above.select("tree", F.col("place").alias("block"), "proof", "top", "root")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.groupBy("tree", block).cogroup(above.groupBy("tree", "block")).applyInArrow(
        down, f"{fields}, proof array<string>, top string, root string")


def sign(leaves: DataFrame, block: int = BLOCK) -> DataFrame:
    """The manifest of a dataset.

    ``leaves`` has ``doc_id``, ``lang`` and ``leaf``, a row's digest; other columns stay, but for
    ``tree``, ``place``, ``size``, ``digest``, ``range`` and ``row``. Adds ``subroot``, the root of the row's
    language, ``root``, that of the dataset, and ``proof``: for each level from the leaf to the root the
    sibling's digest after ``L`` or ``R``, the side it stands on, or an empty text where there is none.

    Null languages come first, as one language; null ``doc_id`` come first in theirs. Rows equal in
    both are ordered by digest. A dataset without rows has no root and gives no rows.
    """

    def finish(subroots: DataFrame) -> DataFrame:
        named = subroots.select(F.col("tree").alias("lang"), F.col("digest").alias("subroot"))
        top = prove(numbered(named, [], ["lang"]).select(
            F.lit(None).cast("string").alias("tree"), "place", "size", F.col("subroot").alias("digest"), "lang"),
            lambda one: one.select("tree", "place", F.array().cast("array<string>").alias("proof"),
                                   F.col("digest").alias("top"), F.col("digest").alias("root")), block)
        return top.select(F.col("lang").alias("tree"), F.lit(0).cast("long").alias("place"), "proof",
                          F.col("digest").alias("top"), "root")

    rows = stored(numbered(stored(leaves), ["lang"], ["doc_id", "leaf"]))
    others = [c for c in leaves.columns if c not in ("lang", "leaf")]
    signed = prove(rows.select(F.col("lang").alias("tree"), "place", "size", F.col("leaf").alias("digest"), *others),
                   finish, block)
    return signed.select(*others, F.col("tree").alias("lang"), F.col("digest").alias("leaf"),
                         F.col("top").alias("subroot"), "root", "proof")


def siblings(proof: str = "proof") -> Column:
    """All sibling digests of a proof in one text, from the leaf's to the one below the root."""
    return F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), "")


def folded(leaf: str, proof: str = "proof") -> Column:
    """The root that a leaf's digest leads to over its proof; another than the dataset's if the row was changed."""
    return F.aggregate(proof, F.col(leaf), lambda below, step: F.sha2(
        F.when(F.startswith(step, F.lit(LEFT)), F.concat(F.substring(step, 2, 64), below))
        .otherwise(F.concat(below, F.substring(step, 2, 64))), 256))
