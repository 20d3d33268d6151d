"""Near-duplicate vectors by product quantisation.

Vectors are dealt to coarse lists by their nearest centre; what remains is coded
per subspace. Every vector then searches the lists nearest to it, as far out as
sampled vectors need to find their links: lookup tables of its products with the
code words give approximate cosines, and wherever the known coding error leaves
room for a link, the exact cosine decides.

Equal vectors are compared once. Lists of any length are cut into blocks, so a
task compares two blocks at a time and emits counts and a spanning forest, never
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.llm.common import map_batches, read, ship_package, stored
from truckwise.llm.components import connected_components

COSINE = 0.9
LIST_ROWS = 500  # aimed at; the number of lists follows the number of vectors
MOST_LISTS = 4096
SAMPLE_ROWS = 20_000  # vectors that centres and code words are fitted on
PROBES = 8  # lists that every vector searches at least
QUERIES = 2000  # vectors that the search is measured on
COMPLETE = 0.99  # share of them that must find all their links
SUBSPACES = 8
CODE_WORDS = 256
BLOCK = 2048


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct vectors that have a direction, with the smallest ``vec_id`` and the number of copies.

    Vectors that are null, empty, zero or hold null or non-finite components are left out.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.where("vec_id IS NOT NULL").where(finite & F.exists(vector, lambda x: x != 0))
            .groupBy(vector.alias("vector")).agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))


def matrix(column, width: int) -> np.ndarray:
    """Unit rows of ``width`` components; shorter vectors are padded with zeros."""
    rows = np.zeros((len(column), width))
    for i, row in enumerate(column):
        rows[i, :len(row)] = row
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)  # first, so that squares stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def k_means(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``rows``, starting from evenly spread rows; an empty centre stays where it is."""
    centres = rows[np.linspace(0, len(rows) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = distances(rows, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, short of each row's own square."""
    return (centres**2).sum(axis=1) - 2 * rows @ centres.T


@dataclass
class Quantiser:
    """Centres of the coarse lists, and code words of the remainders for each subspace."""

    centres: np.ndarray
    words: list[np.ndarray]
    cuts: list[int]

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int) -> Quantiser:
        centres = k_means(rows, min(lists, len(rows)))
        rest = rows - centres[distances(rows, centres).argmin(axis=1)]
        cuts = np.linspace(0, rows.shape[1], min(SUBSPACES, rows.shape[1]) + 1).astype(int).tolist()
        words = [k_means(rest[:, a:b], min(CODE_WORDS, len(rows))) for a, b in zip(cuts, cuts[1:])]
        return cls(centres, words, cuts)

    def gaps(self, rows: np.ndarray) -> np.ndarray:
        """How far each row lies from the border between its own list and every other.

        A vector of another list is at least that far away.
        """
        away = distances(rows, self.centres)
        own = self.centres[away.argmin(axis=1)]
        apart = (own**2).sum(axis=1)[:, None] + distances(own, self.centres)
        return (away - away.min(axis=1, keepdims=True)) / (2 * np.sqrt(np.maximum(apart, 1e-12)))

    def encode(self, rows: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the rows, and how far each row lies from what its codes stand for."""
        rest = rows - self.centres[lists]
        codes = np.column_stack([distances(rest[:, a:b], w).argmin(axis=1)
                                 for a, b, w in zip(self.cuts, self.cuts[1:], self.words)])
        coded = np.hstack([w[codes[:, i]] for i, w in enumerate(self.words)])
        return codes, np.linalg.norm(rest - coded, axis=1)

    def products(self, queries: np.ndarray, codes: np.ndarray, centre: int) -> np.ndarray:
        """Approximate cosines of queries with coded rows of one list, summed from lookup tables."""
        total = np.repeat((queries @ self.centres[centre])[:, None], len(codes), axis=1)
        for i, (a, b, w) in enumerate(zip(self.cuts, self.cuts[1:], self.words)):
            total += (queries[:, a:b] @ w.T)[:, codes[:, i]]
        return total


def compare_block(own: pd.DataFrame, quantiser: Quantiser, width: int) -> pd.DataFrame:
    """Links of one block of queries with one block of a list: per vector its links and a forest label."""
    searching, listed = own[own["query"]], own[~own["query"]]
    queries, rows = matrix(searching["vector"], width), matrix(listed["vector"], width)
    q_id, r_id = searching["rep"].to_numpy(), listed["rep"].to_numpy()
    none = pd.DataFrame({"node": [], "links": [], "label": []}, dtype="int64")
    if not len(q_id) or not len(r_id):
        return none
    centre = int(own["list"].iloc[0])
    codes, errors = quantiser.encode(rows, np.full(len(rows), centre))
    linked = np.zeros((len(q_id), len(r_id)), bool)
    for at in range(0, len(q_id), 256):
        part = slice(at, at + 256)
        # A unit query's true cosine differs from the approximate one by the row's coding error at most.
        near = quantiser.products(queries[part], codes, centre) + errors >= COSINE - 1e-9
        near &= q_id[part, None] != r_id
        columns = np.flatnonzero(near.any(axis=0))
        linked[part, columns] = near[:, columns] & (queries[part] @ rows[columns].T >= COSINE)
    links = linked @ listed["copies"].to_numpy()
    found, met = links > 0, linked.any(axis=0)
    if not found.any():
        return none
    linked, q_id, r_id = linked[np.ix_(found, met)], q_id[found], r_id[met]
    q_label, r_label, last = q_id, r_id, np.iinfo(np.int64).max
    while True:  # both sides take the lowest label they are linked with, until nothing changes
        q_new = np.minimum(q_label, np.where(linked, r_label, last).min(axis=1))
        r_new = np.minimum(r_label, np.where(linked, q_new[:, None], last).min(axis=0))
        if (q_new == q_label).all() and (r_new == r_label).all():
            break
        q_label, r_label = q_new, r_new
    return pd.DataFrame({"node": np.concatenate([q_id, r_id]), "label": np.concatenate([q_label, r_label]),
                         "links": np.concatenate([links[found], np.zeros(len(r_id), np.int64)])})


def partners(queries: np.ndarray) -> np.ndarray:
    """A vector just linked with each query, in a random direction that follows the spread of the queries."""
    draw = np.random.default_rng(11)
    aside = draw.normal(size=(len(queries), len(queries))) @ (queries - queries.mean(axis=0))
    aside -= (aside * queries).sum(axis=1, keepdims=True) * queries
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    return COSINE * queries + np.sqrt(1 - COSINE**2) * aside


def search_gap(classes: DataFrame, quantiser: Quantiser, queries: np.ndarray, ids: np.ndarray) -> float:
    """The gap up to which lists must be searched for ``COMPLETE`` of the queries to find all their links.

    Queries are compared with every vector. Links may be too rare to tell, so the gap also
    suffices for made-up partners of the queries.
    """
    gaps = quantiser.gaps(queries)
    shared = classes.sparkSession.sparkContext.broadcast((quantiser, queries, ids, gaps))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser, queries, ids, gaps = shared.value
        needed = np.full(len(queries), -1.0)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                rows = matrix(part.column("vector").to_pylist(), queries.shape[1])
                linked = (queries @ rows.T >= COSINE) & (ids[:, None] != part.column("rep").to_numpy())
                lists = distances(rows, quantiser.centres).argmin(axis=1)
                needed = np.maximum(needed, np.where(linked, gaps[:, lists], -1.0).max(axis=1))
        met = np.flatnonzero(needed >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(needed[met])], ["query", "gap"])

    found = (map_batches(classes.select("rep", "vector"), run, "query long, gap double")
             .groupBy("query").agg(F.max("gap").alias("gap")).toPandas()["gap"])
    lists = distances(partners(queries), quantiser.centres).argmin(axis=1)
    return max(float(np.quantile(needed, COMPLETE, method="higher"))
               for needed in (gaps[np.arange(len(queries)), lists], found) if len(needed))


def deal(classes: DataFrame, quantiser: Quantiser, width: int, probes: int, gap: float) -> DataFrame:
    """Each vector once in its own list, and once as a query in each list up to ``gap`` away.

    These are at least the ``probes`` nearest lists.
    """
    shared = classes.sparkSession.sparkContext.broadcast(quantiser)
    probes = min(probes, len(quantiser.centres))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                rows = matrix(part.column("vector").to_pylist(), width)
                away = distances(rows, shared.value.centres)
                near = shared.value.gaps(rows) <= gap
                np.put_along_axis(near, np.argpartition(away, probes - 1, axis=1)[:, :probes], True, axis=1)
                row, lists = np.nonzero(near)
                for chosen, into, query in [(np.arange(len(rows)), away.argmin(axis=1), False), *(
                        (row[i:i + 4 * BLOCK], lists[i:i + 4 * BLOCK], True) for i in range(0, len(row), 4 * BLOCK))]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(into.astype(np.int32)), pa.array(np.full(len(chosen), query)),
                         *(part.column(c).take(pa.array(chosen)) for c in ("rep", "copies", "vector"))],
                        ["list", "query", "rep", "copies", "vector"])

    return map_batches(classes.select("rep", "copies", "vector"), run,
                       "list int, query boolean, rep long, copies long, vector array<double>")


def near_duplicate_links(vectors: DataFrame, probes: int = PROBES) -> DataFrame:
    """Links of cosine 0.9 or more between vectors.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly) and
    ``component_id`` (the smallest ``vec_id`` reachable), one row per input row.
    Unusable vectors (see ``usable``) link with nothing. Shorter vectors count as
    padded with zeros, a repeated ``vec_id`` as another vector; other columns are ignored.
    A vector searches the ``probes`` nearest lists, and more where links may lie beyond.
    """
    spark = vectors.sparkSession
    classes = stored(usable(vectors))
    count, width = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if count:
        chosen = F.pmod(F.xxhash64("rep"), F.lit(1_000_000)) < 1_000_000 * SAMPLE_ROWS / count
        sample = classes.where(chosen).select("rep", "vector").toPandas()
        if not len(sample):
            sample = classes.limit(1).select("rep", "vector").toPandas()
        rows, lists, gap = matrix(sample["vector"], width), min(MOST_LISTS, -(-count // LIST_ROWS)), 0.0
        if lists > probes:  # else every list is searched
            # Centres lie closer to the vectors they were fitted on, so others measure the search.
            asked = np.zeros(len(rows), bool)
            asked[::-(-len(rows) // min(QUERIES, -(-len(rows) // 5)))] = True
            quantiser = Quantiser.fit(rows[~asked], lists)
            gap = search_gap(classes, quantiser, rows[asked], sample["rep"].to_numpy()[asked])
        else:
            quantiser = Quantiser.fit(rows, lists)
        dealt = stored(deal(classes, quantiser, width, probes, gap))
        # At most MOST_LISTS rows.
        blocks = F.broadcast(dealt.groupBy("list").agg(
            F.ceil(F.count_if("query") / BLOCK).cast("int").alias("query_blocks"),
            F.greatest(F.lit(1), F.ceil(F.count_if(~F.col("query")) / BLOCK)).cast("int").alias("row_blocks")))

        def block(of_queries: bool):
            total = F.col("query_blocks" if of_queries else "row_blocks")
            mine = F.array(F.pmod(F.xxhash64("rep"), total).cast("int"))
            every = F.sequence(F.lit(0), total - 1)
            return F.explode(F.when(F.col("query") == F.lit(of_queries), mine).otherwise(every))

        shared = spark.sparkContext.broadcast(quantiser)
        ship_package(spark)
        found = stored(
            dealt.join(blocks, "list").withColumn("query_block", block(True)).withColumn("row_block", block(False))
            .groupBy("list", "query_block", "row_block")
            .applyInPandas(lambda own: compare_block(own, shared.value, width), "node long, label long, links long"))
    else:
        found = spark.createDataFrame([], "node long, label long, links long")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("label").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    described = (classes.join(links.withColumnRenamed("node", "rep"), "rep", "left")
                 .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
                 .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "rep").alias("component_id")))
    own = vectors.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("embedding").cast("array<double>")).alias("vector"))
    return own.join(described, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def vector_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector, and whether it represents its group."""
    return near_duplicate_links(read(spark, folder, "embeddings")).withColumn("kept", F.expr("vec_id = component_id"))
