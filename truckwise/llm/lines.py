"""Dropping lines that earlier documents already hold.

Line hashes live in levelled sorted runs. A new batch of documents is
anti-joined with the runs, and the lines it adds become a new run; when a level
is full its runs are merged into one run of the next level, so each hash is
rewritten once per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.llm.common import WHITE, map_batches, read, stored

LEAST_CHARS = 10
RUNS_PER_LEVEL = 3
BATCHES = 4
LINE = ["line_hash", "line_check"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.btrim(line, F.lit(WHITE)), upper, upper.lower())


def line_hashes(docs: DataFrame) -> DataFrame:
    """One row per line of at least ten characters: document, text version, position and 96 bits of hash."""
    lines = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\\n")).alias("at", "line"))
    return (lines.withColumn("line", line_key(F.col("line"))).where(F.length("line") >= LEAST_CHARS)
            .select("doc_id", "version", "at", F.xxhash64("line").alias("line_hash"), F.hash("line").alias("line_check")))


class LineRuns:
    """Sorted runs of (line, first document), newest runs on the lowest level; a line is in one run only."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []

    def lines(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.union, runs) if runs else None

    def add(self, hashes: DataFrame) -> None:
        """Take in a batch; its documents count as later than all before it."""
        new = hashes.groupBy(LINE).agg(F.min("doc_id").alias("first_doc"))
        known = self.lines()
        if known is not None:
            new = new.join(known.select(LINE).hint("merge"), LINE, "left_anti")
        self._push(0, new)

    def _push(self, level: int, rows: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(rows.sortWithinPartitions(LINE)))
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            merged = reduce(DataFrame.union, self.levels[level])
            self.levels[level] = []
            self._push(level + 1, merged.repartitionByRange(*LINE))


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Remove every line that a document of a smaller ``doc_id`` holds.

    Lines compare without outer white space and A-Z case; those under ten
    characters always stay. Batches are taken in the order of ``doc_id``.
    ``text`` becomes the lines that stay; ``n_lines`` and ``n_dropped`` are
    added. A null or empty text is one empty line. Rows with a null ``doc_id``
    stay unchanged, repeated rows are cleaned alike, and columns of ``docs``
    named like the two counts are replaced.
    """
    docs = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    hashes = stored(line_hashes(docs))
    cuts = hashes.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    runs = LineRuns()
    for low, high in zip(edges, edges[1:]):
        own = hashes if low is None else hashes.where(F.col("doc_id") > low)
        runs.add(own if high is None else own.where(F.col("doc_id") <= high))
    repeated = (hashes.join(runs.lines(), LINE).where("first_doc < doc_id")
                .groupBy("doc_id", "version").agg(F.collect_set("at").alias("dropped_lines")))
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    packed = docs.select("doc_id", F.xxhash64("text").alias("version"), "text",
                         F.struct(*[docs[c] for c in others]).alias("rest"))
    return _without_lines(packed.join(repeated, ["doc_id", "version"], "left")).select(
        *[F.col("rest")[c].alias(c) if c in others else F.col(c) for c in docs.columns if c in (*others, "text")],
        "n_lines", "n_dropped")


def _without_lines(docs: DataFrame) -> DataFrame:
    """``rest``, the text without ``dropped_lines`` and the two counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, drops = [], [], []
            for text, dropped in zip(batch.column("text").to_pylist(), batch.column("dropped_lines").to_pylist()):
                gone = set(dropped or ())
                counts.append(text.count("\n") + 1)
                drops.append(len(gone))
                texts.append("\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)
                             if gone else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                 pa.array(drops, pa.int64())], ["rest", "text", "n_lines", "n_dropped"])

    rest = docs.schema["rest"].dataType.simpleString()
    return map_batches(docs.select("rest", "text", "dropped_lines"), run,
                       f"rest {rest}, text string, n_lines long, n_dropped long")


def clean_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, in its own columns; ``n_chars``, if there, is counted anew."""
    packed = docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("document"))
    cleaned = drop_repeated_lines(packed)
    return cleaned.select(*[
        F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
        else F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def line_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document, with a digest of the text that stays."""
    cleaned = drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
