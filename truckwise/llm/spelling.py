"""Groups of spelling variants, found in a trie of letter counts.

A word's path in the trie is how often it has the letters of the first group, of the second, and so on.
Inserting, deleting or replacing one character adds at most one letter to a group and takes at most one from
another. A depth-first search therefore follows, for each word, all branches within a surplus of one and a
deficit of one; the words at the leaves it reaches are compared with it.

The trie of a whole vocabulary is divided among tasks at nodes that hold too many words for one. Each word
goes to every part in which the search for it continues.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truckwise.llm.common import map_batches, ship_package, stored

LETTERS = r"A-Za-z\u00c0-\u00ff"
MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10  # a form is at least so many times as frequent as its variant
# Letters by frequency; all others are the last group.
GROUPS = (*"etaoinsrhldcumfp", "gwybv")
PART_WORDS = 20_000
PARTS = 50_000
LEAF_WORDS = 8
COUNTED_WORDS = 500_000
CELLS = 4_000_000
# Of words with MIN_LENGTH characters or more, one change leaves this many at the start or at the end.
KEPT = MIN_LENGTH // 2


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts: runs of ``LETTERS`` with A-Z in lower case."""
    letters = re.compile(f"[{LETTERS}]+")

    def rows(counts: Counter) -> pa.RecordBatch:
        lower = Counter()
        for word, n in counts.items():
            lower[word.encode().lower()] += n  # of bytes: A-Z only
        return pa.RecordBatch.from_arrays(
            [pa.array(lower.keys(), pa.binary()).cast(pa.string()), pa.array(lower.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(letters.findall(text.as_py() or ""))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    found = map_batches(docs.select(F.col("text").cast("string").alias("text")), run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(word: str = "word") -> Column:
    """How many letters of each group the word has."""
    counts = [F.length(word) - F.length(F.translate(word, letters, "")) for letters in GROUPS]
    return F.array(*counts, F.length(F.translate(word, "".join(GROUPS), "")))


def grow(counts: np.ndarray, rows: np.ndarray, depth: int = 0) -> dict | np.ndarray:
    """The trie of some rows of ``counts``; a leaf holds row numbers."""
    if len(rows) <= LEAF_WORDS or depth == counts.shape[1]:
        return rows
    own = counts[rows, depth]
    return {int(n): grow(counts, rows[own == n], depth + 1) for n in np.unique(own)}


def search(node, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, object]]:
    """All leaves within reach: the rows of ``counts`` that reach it, whether each spent nothing, and the leaf."""

    def visit(node, depth, rows, surplus, deficit):
        if not isinstance(node, dict):
            yield rows, ~(surplus | deficit), node
            return
        own = counts[rows, depth]
        for n, child in node.items():
            more = own - n
            fits = np.flatnonzero((more == 0) | ((more == 1) & ~surplus) | ((more == -1) & ~deficit))
            if len(fits):
                yield from visit(child, depth + 1, rows[fits], surplus[fits] | (more[fits] == 1),
                                 deficit[fits] | (more[fits] == -1))

    none = np.zeros(len(counts), bool)
    return visit(node, 0, np.arange(len(counts)), none, none)


def ends(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last ``KEPT`` characters of every word, as numbers."""
    place = np.array([1 << 21 * i for i in range(KEPT)])
    sides = (np.array([word[part] for word in words], f"U{KEPT}").view(np.uint32).reshape(-1, KEPT) @ place
             for part in (slice(KEPT), slice(-KEPT, None)))
    return tuple(sides)


def one_apart(words: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of rows (a, b) differ by exactly one inserted, deleted or replaced character."""
    near = np.zeros(len(a), bool)
    longer = lengths[a] >= lengths[b]
    a, b = np.where(longer, a, b), np.where(longer, b, a)
    by_length = np.argsort(lengths[a])
    start = 0
    while start < len(a):
        # Words in a piece are of similar length, so that one long word doesn't widen the table for all.
        widths = lengths[a[by_length[start:start + CELLS // 8]]]
        stop = start + max(1, int(np.searchsorted(widths * np.arange(1, len(widths) + 1), CELLS, "right")))
        piece = by_length[start:stop]
        width = int(lengths[a[piece[-1]]]) + 1
        left, right = (np.array(words[side[piece]], f"U{width}").view(np.uint32).reshape(-1, width) for side in (a, b))
        differ = left != right
        shifted = left[:, 1:] != right[:, :-1]
        # One letter longer: equal up to some letter, and behind it when that is left out.
        last = np.where(shifted.any(axis=1), width - 1 - np.argmax(shifted[:, ::-1], axis=1), 0)
        same = lengths[a[piece]] == lengths[b[piece]]
        near[piece] = np.where(same, differ.sum(axis=1) == 1,
                               (lengths[a[piece]] == lengths[b[piece]] + 1) & (last <= np.argmax(differ, axis=1)))
        start = stop
    return near


def parts_of(vocabulary: DataFrame, part_words: int) -> object:
    """The top of the trie: leaves are (number, blocks) of parts with about ``part_words`` words.

    Nodes with more words are divided. Words that agree in all counts and are still too many are dealt over
    several blocks. At most ``PARTS`` nodes are divided at each depth, so the result has a bounded size.
    """
    paths = stored(vocabulary.groupBy("counts").agg(F.count("*").alias("words"))
                   .select("words", F.explode(F.transform(F.sequence(F.lit(0), F.size("counts")),
                                                          lambda depth: F.slice("counts", 1, depth))).alias("path"))
                   .groupBy("path").agg(F.sum("words").alias("words")))
    total = paths.where(F.size("path") == 0).first()
    limit = max(part_words, total["words"] // PARTS if total else 0)
    full = F.broadcast(paths.where(F.col("words") > limit).select(F.col("path").alias("parent")))
    children = paths.where(F.size("path") > 0).join(
        full, F.slice("path", 1, F.size("path") - 1) == F.col("parent")).select("path", "words").collect()
    top: dict = {}
    nodes = {(): top}
    for number, (path, words) in enumerate(sorted((tuple(row["path"]), row["words"]) for row in children), 1):
        inner = words > limit and len(path) <= len(GROUPS)
        nodes[path] = nodes[path[:-1]][path[-1]] = {} if inner else (number, -(-words // limit))
    return top or (0, 1)


def near_words(vocabulary: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """Pairs (``word``, ``other``) of different words one character apart, in both directions, with the other's ``n``."""
    vocabulary = stored(vocabulary.select("word", "n", letter_counts().alias("counts")))
    ship_package(vocabulary.sparkSession)
    top = vocabulary.sparkSession.sparkContext.broadcast(parts_of(vocabulary, part_words))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            counts = np.array(batch.column("counts").to_pylist())
            homes = np.array([crc32(word.encode()) for word in batch.column("word").to_pylist()])
            for rows, unspent, (part, blocks) in search(top.value, counts):
                for block in range(blocks):
                    sent = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), part)), pa.array(np.full(len(rows), block)),
                         pa.array(unspent & (homes[rows] % blocks == block)), *sent.columns],
                        ["part", "block", "home", *sent.schema.names])

    def compare(table: pa.Table) -> pa.Table:
        words, n = np.array(table["word"].to_pylist(), object), table["n"].to_numpy()
        lengths = np.array([len(word) for word in words])
        counts = np.array(table["counts"].to_pylist())
        first, last = ends(words)
        found, held, size = [np.empty((0, 2), np.int64)], [], 0

        def verified() -> np.ndarray:
            a, b = np.concatenate(held, axis=1)
            alike = np.flatnonzero((first[a] == first[b]) | (last[a] == last[b]))
            pairs = np.column_stack([a[alike], b[alike]])
            return pairs[one_apart(words, lengths, *pairs.T)]

        for rows, _, leaf in search(grow(counts, np.flatnonzero(table["home"].to_numpy())), counts):
            for piece in np.array_split(rows, len(rows) * len(leaf) // CELLS + 1):
                held.append(np.stack([np.repeat(piece, len(leaf)), np.tile(leaf, len(piece))]))
                size += len(piece) * len(leaf)
                if size > CELLS // 8:
                    found.append(verified())
                    held, size = [], 0
        if held:
            found.append(verified())
        pairs = np.concatenate(found)
        return pa.table({"word": pa.array(words[pairs[:, 0]], pa.string()),
                         "other": pa.array(words[pairs[:, 1]], pa.string()), "n": n[pairs[:, 1]]})

    dealt = map_batches(vocabulary, deal, "part long, block long, home boolean, word string, n long, counts array<int>")
    return dealt.groupBy("part", "block").applyInArrow(compare, "word string, other string, n long")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each pass doubles the steps taken; a form is ``RATIO``
    times as frequent as its word, so chains are short."""
    known = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(known.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        known = further.drop("next")
        if further.where("next IS NOT NULL").isEmpty():
            return known


def spelling_variants(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """The usual spelling of every word that has one.

    ``words`` has distinct ``word`` and their number of occurrences ``n``; those shorter than ``MIN_LENGTH`` or
    rarer than ``MIN_COUNT`` are left out, as are nulls. Two words are near if they differ by one character
    inserted, deleted or replaced. Returns per word ``n_near``, its ``form`` (the most frequent near word, the first in
    code-point order among equals, if at least ``RATIO`` times as frequent), the form's ``form_n``, and ``root``, the last
    word reached from form to form (the word itself without a form). ``part_words`` bounds the words that one
    task searches in at a time; it doesn't change the result.
    """
    vocabulary = stored(words.where((F.length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT)).select("word", "n"))
    best = near_words(vocabulary, part_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "other")).alias("best"))
    joined = vocabulary.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    usual = F.col("form_n") >= RATIO * F.col("n")
    found = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                 F.when(usual, F.col("best.other")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")))
    return found.join(roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling(docs: DataFrame) -> DataFrame:
    """``spelling_variants`` of all words in the texts. Null texts have none; other columns are ignored."""
    return spelling_variants(count_words(docs))
