"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents with equal shingle sets are first merged. Each remaining set gets
several short signatures; every one of them defines a sorted order in which
similar sets share a long prefix. Candidates are the neighbours in an order
that share at least ``MIN_PREFIX`` values: in a sparse region that admits all
of them, in a dense region the nearest, which share the longest prefixes. Links
are confirmed on full shingle sets. An exact join on shared shingles then
settles the sets that had more neighbours than were looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.llm.common import map_batches, read, ship_package, small, stored
from truckwise.llm.components import connected_components

SHINGLE = 5
SIMILARITY = 75  # per cent of the union
ORDERS = 16
DEPTH = 6
MIN_PREFIX = 2
NEAREST = 3
REACH = 64
FEW = 8  # sets with a shingle that are compared two by two; more of them are a crowd
BLOCK = 2000
COLUMNS = 4096
LEAST_ESTIMATE = 0.55  # of similarity, from 96 values: over four standard errors below a link

_random = np.random.default_rng(7)
MULTIPLIERS = _random.integers(1, 2**63, ORDERS * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PRIME = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles.

    A-Z are lower-cased. A text of fewer words is one shingle; one without words has none.
    """
    # On UTF-8 bytes, lower() and split() touch ASCII letters and white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    length = min(SHINGLE, len(words))
    total = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        total = total * PRIME + hashes[i:i + len(total)]
        total ^= total >> np.uint64(29)
    return np.unique(total * PRIME)


def min_hashes(hashes: np.ndarray) -> np.ndarray:
    """The signature: for each multiplier, the smallest upper half of its products with the hashes."""
    lowest = np.full(len(MULTIPLIERS), 2**64 - 1, np.uint64)
    for start in range(0, len(hashes), 4096):
        lowest = np.minimum(lowest, (MULTIPLIERS[:, None] * hashes[None, start:start + 4096]).min(axis=1))
    return (lowest >> np.uint64(32)).astype(np.uint32)


def describe_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (null without words) and, once per batch and set, ``signature``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str | None, tuple[int, bytes | None]] = {}
            rows = []
            for text in batch.column("text").to_pylist():
                signature = None
                if text not in known:
                    found = shingles(text)
                    known[text] = (len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                                   if len(found) else None)
                    if len(found):
                        signature = min_hashes(found).tobytes()
                rows.append((*known[text], signature))
            sizes, sets, signatures = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_id", "signature"])

    return map_batches(docs.select("doc_id", "text"), run,
                       "doc_id long, n_shingles long, set_id binary, signature binary")


def forest(sets: DataFrame) -> DataFrame:
    """One row per set and order: the signature values that sort it, and a byte of every value as a sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(n, -1)
            sketch = pa.array([row.tobytes() for row in values.astype(np.uint8)], pa.binary())
            for order in range(ORDERS):
                own = np.ascontiguousarray(values[:, order * DEPTH:(order + 1) * DEPTH]).astype(">u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, order, np.int32)), pa.array([row.tobytes() for row in own], pa.binary()),
                     batch.column("rep"), sketch], ["tree", "prefix", "rep", "sketch"])

    return map_batches(sets.select("rep", "signature"), run, "tree int, prefix binary, rep long, sketch binary")


def neighbours(trees: DataFrame) -> DataFrame:
    """Candidate pairs (a, b), and as ``a = b`` the sets that may have others.

    These had more than ``NEAREST`` candidates, or their region goes on beyond
    ``REACH`` rows or the end of a partition. Orders are cut into ranges of rows, not of keys, so
    a region of any size is spread over tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if not table.num_rows:
                continue
            fresh = 0
            if tail is None:
                yield _edge(table.slice(0, REACH), 0)
            else:
                fresh = tail.num_rows
                table = pa.concat_tables([tail, table])
            tail = table.slice(max(0, table.num_rows - REACH)).combine_chunks()
            yield _near_rows(table, fresh)
        if tail is not None:
            yield _edge(tail, -1)

    ordered = trees.repartitionByRange("tree", "prefix", "rep").sortWithinPartitions("tree", "prefix", "rep")
    return map_batches(ordered, run, "a long, b long")


def _regions(table: pa.Table) -> np.ndarray:
    """What the rows of one region have in common: the order's number and the first values of the prefix."""
    prefixes = np.frombuffer(b"".join(table["prefix"].to_pylist()), ">u4").reshape(-1, DEPTH)
    return np.column_stack([table["tree"].to_numpy().astype(np.uint32), prefixes[:, :MIN_PREFIX]])


def _rows(pairs: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
    found = np.concatenate([pairs, np.column_stack([others, others])])
    return pa.RecordBatch.from_arrays([pa.array(found.min(axis=1)), pa.array(found.max(axis=1))], ["a", "b"])


def _edge(table: pa.Table, row: int) -> pa.RecordBatch:
    """The sets in the region of the first or last row, which may go on in another partition."""
    regions = _regions(table)
    return _rows(np.empty((0, 2), np.int64), table["rep"].to_numpy()[(regions == regions[row]).all(axis=1)])


def _near_rows(table: pa.Table, fresh: int) -> pa.RecordBatch:
    """Pairs within one sorted piece whose later row is at or after ``fresh``."""
    n = table.num_rows
    rep, regions = table["rep"].to_numpy(), _regions(table)
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(n, len(MULTIPLIERS))
    none = np.empty((0, 2), np.int64)
    taken, pairs, others = np.zeros(n, np.int64), [none], [none]
    for offset in range(1, min(REACH, n - 1) + 1):
        at = np.flatnonzero((regions[:-offset] == regions[offset:]).all(axis=1))
        if not len(at):
            break
        if offset == REACH:
            others.append(np.column_stack([rep[at], rep[at + offset]]))
        at = at[at + offset >= fresh]
        alike = np.concatenate([(sketch[part] == sketch[part + offset]).mean(axis=1)
                                for part in np.array_split(at, len(at) // 4096 + 1)])
        at = at[alike >= LEAST_ESTIMATE]
        taken[at] += 1
        found = np.column_stack([rep[at], rep[at + offset]])
        pairs.append(found[taken[at] <= NEAREST])
        others.append(found[taken[at] > NEAREST])
    return _rows(np.concatenate(pairs), np.unique(np.concatenate(others)))


def shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``hashes``, the full shingle set, of the documents in ``ids`` (distinct ``doc_id``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([shingles(t).view(np.int64) for t in batch.column("text").to_pylist()],
                                                  pa.list_(pa.int64()))], ["id", "hashes"])

    return stored(map_batches(docs.select("doc_id", "text").join(small(ids), "doc_id", "left_semi"), run,
                              "id long, hashes array<long>").dropDuplicates(["id"]))


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets share at least 75 per cent of their union."""
    sets = shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    both = (small(pairs).join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("hashes").alias("right")), "b")
            .withColumn("shared", F.size(F.array_intersect("left", "right"))))
    return both.where(100 * F.col("shared") >= SIMILARITY * (F.size("left") + F.size("right") - F.col("shared"))
                      ).select("a", "b")


def compare_sets(table: pa.Table) -> pa.Table:
    """Links between the sets of two blocks, only as many as join their components.

    Overlaps of all pairs are matrix products over some thousand shingles at a time.
    """
    component, n = table["component"].to_numpy(), table["n"].to_numpy()
    hashes = table["shared"].combine_chunks()
    lengths = np.diff(hashes.offsets.to_numpy())
    owner = np.repeat(np.arange(len(n)), lengths)
    _, column = np.unique(hashes.flatten().to_numpy(), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    left, right = np.flatnonzero(table["first"].to_numpy()), np.flatnonzero(table["second"].to_numpy())
    overlap = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        held = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(n), COLUMNS), np.float32)
        holds[owner[held], column[held] - start] = 1
        overlap += holds[left] @ holds[right].T
    linked = 100 * overlap >= SIMILARITY * (n[left, None] + n[right] - overlap)
    a, b = np.nonzero(linked & (component[left, None] != component[right]))
    a, b = left[a], right[b]
    pairs, at = np.unique(np.column_stack([component[a], component[b]]), axis=0, return_index=True)
    joined: dict[int, int] = {}

    def root(node: int) -> int:
        while node in joined:
            node = joined[node]
        return node

    kept = []
    for (one, other), i in zip(pairs.tolist(), at.tolist()):
        one, other = root(one), root(other)
        if one != other:
            joined[max(one, other)] = min(one, other)
            kept.append(i)
    ids = table["id"].to_numpy()
    return pa.table({"a": ids[a[kept]], "b": ids[b[kept]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def links_between(sets: DataFrame, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that join all components with a link between them, without an estimate or a limit.

    ``sets`` has ``id``, ``component`` and ``hashes``. Only shingles found in
    several components can link two of them, and most sets hold too few of
    these. Sets of a component with the same shared shingles overlap with others
    alike, so the smallest stands for them all. Two linked sets share one of
    their rarest shared shingles: the overlap is at least 3/4 of either, so it
    cannot lie wholly behind the first quarter. Such a shingle with few holders gives its pairs at
    once. Those with more join their holders to crowds, whose members are compared in blocks.
    """
    each = sets.select("id", "component", F.size("hashes").alias("n"), F.explode("hashes").alias("hash"))
    mixed = stored(each.groupBy("hash").agg(F.count("*").alias("holders"), F.min("component").alias("low"),
                                            F.max("component").alias("high"))
                   .where("low < high").select("hash", "holders"))
    shared = (each.join(small(mixed), "hash").groupBy("id", "component", "n")
              .agg(F.array_sort(F.collect_list(F.struct("holders", "hash"))).alias("shared"))
              .where(100 * F.size("shared") >= SIMILARITY * F.col("n")))
    smallest = stored(shared.groupBy("component", F.col("shared.hash").alias("shared"))
                      .agg(F.min(F.struct("n", "id")).alias("least")).select("least.*", "component", "shared"))
    rarest = smallest.select("id", "component", F.explode(F.slice(
        "shared", 1, F.size("shared") - F.ceil(F.col("n") * SIMILARITY / 100).cast("int") + 1)).alias("hash"))
    holders = stored(rarest.groupBy("hash").agg(F.count("*").alias("holders"), F.min("id").alias("least")).where("holders > 1"))
    few = rarest.join(small(holders.where(F.col("holders") <= FEW).select("hash")), "hash")
    pairs = few.groupBy("hash").agg(F.array_sort(F.collect_list(F.struct("id", "component"))).alias("held")).select(
        F.explode("held").alias("x"), "held").select("x", F.explode("held").alias("y")).where(
        "x.id < y.id AND x.component <> y.component").select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    left, right = (smallest.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"),
                                   F.col("shared").alias(f"shared_{side}")) for side in ("a", "b"))
    links = (pairs.join(left, "a").join(right, "b")
             .withColumn("overlap", F.size(F.array_intersect("shared_a", "shared_b")))
             .where(f"100 * overlap >= {SIMILARITY} * (n_a + n_b - overlap)").select("a", "b"))
    many = rarest.join(small(holders.where(F.col("holders") > FEW).select("hash", "least")), "hash")
    met = stored(many.select(F.col("id").alias("a"), F.col("least").alias("b")).distinct())
    return links.union(crowd_links(smallest, met, block))


def crowd_links(sets: DataFrame, met: DataFrame, block: int) -> DataFrame:
    """Links between the ``sets`` of every crowd. ``met`` joins the members of a crowd by pairs (a, b)."""
    ship_package(sets.sparkSession)
    crowds = connected_components(met).withColumnRenamed("node", "id")
    members = stored(met.select(F.col("a").alias("id")).distinct().join(crowds, "id", "left").select(
        "id", F.coalesce("component", "id").alias("crowd")))
    blocks = members.groupBy("crowd").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    # Every block meets each block of its crowd once, itself included.
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    dealt = (sets.join(members, "id").join(blocks, "crowd").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("crowd", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id",
                     "component", "n", "shared")
             .withColumn("first", F.expr("own = i")).withColumn("second", F.expr("own = j")))
    return dealt.groupBy("crowd", "i", "j").applyInArrow(compare_sets, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable over links. Texts without words, null ones included,
    link with nothing. Rows with a null ``doc_id`` are left out; a repeated
    ``doc_id`` is one document per row and must carry one text. Other columns
    are ignored, whatever their names.
    """
    docs = docs.where("doc_id IS NOT NULL")
    described = stored(describe_sets(docs))
    sets = stored(described.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("rep"), F.max("signature").alias("signature")))
    found = stored(neighbours(forest(sets)).distinct())
    links = stored(confirmed(found.where("a < b"), docs))
    groups = connected_components(links)
    rest = found.where("a = b").select(F.col("a").alias("doc_id"))
    if not rest.isEmpty():
        hashes = shingle_sets(docs, rest).join(groups.withColumnRenamed("node", "id"), "id", "left")
        more = stored(links_between(hashes.withColumn("component", F.coalesce("component", "id"))))
        if not more.isEmpty():
            groups = connected_components(links.union(more))
    groups = sets.select("set_id", "rep").join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_id", F.coalesce("component", "rep").alias("component"))
    return described.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without documents that nearly repeat one of a smaller ``doc_id``."""
    groups = near_duplicates(docs)
    repeated = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document represents it."""
    return near_duplicates(read(spark, folder, "documents")).withColumn("kept", F.expr("doc_id = component_id"))
