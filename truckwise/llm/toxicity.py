"""Toxic passages as maximal scoring segments of word log-odds.

Labelled documents give words, and the beginnings of words, log-odds under a
Dirichlet prior; a word scores as its best known form, and words that mark
neither class share a slightly negative score. A linear scan
finds every maximal scoring segment of a text. Extreme-value statistics turn
segment scores into surprise, which a logistic curve maps to a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.llm.common import map_batches, read, small, stored

WORDS = re.compile(r"[^\W_]+")
PRIOR = 0.05  # weight of the prior, as a share of all counts
LEAST_Z = 4.0
LEAST_SCORE = 2.5  # log-odds below which a word is no mark of toxic text
LEXICON = 20_000  # size of the model: the words of highest z-score
CURVE_ROWS = 20_000  # labelled documents that the final curve is fitted on
DRIFT = -0.15  # score of every word outside the lexicon
STEMS = range(3, 9)  # lengths of the beginnings that count as forms of a word, so that compounds share evidence


def forms(word: str) -> list[str]:
    """The word and, marked by a hyphen, its beginnings."""
    return [word, *(word[:n] + "-" for n in STEMS if n < len(word))]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (any form of one) with the labelled documents that hold it, by label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts[toxic].update({form for word in set(WORDS.findall((text or "").lower())) for form in forms(word)})
            words = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)],
                ["word", "clean", "toxic"])

    return (map_batches(docs.select("text", F.col("toxic").cast("int").alias("toxic")), run,
                        "word string, clean long, toxic long")
            .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


@dataclass
class ToxicityModel:
    """Scores of the lexicon's words, the extreme-value rate and the final curve."""

    scores: dict[str, float]
    rate: float = 1.0
    share: float = 0.0  # of toxic documents among those without a segment
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self) -> None:
        self.words: dict[str, float | None] = {}

    def score(self, word: str) -> float | None:
        """The word's best score in the lexicon, None outside it."""
        if word not in self.words:
            if len(self.words) > 500_000:
                self.words.clear()
            self.words[word] = max((self.scores[f] for f in forms(word) if f in self.scores), default=None)
        return self.words[word]

    def segments(self, text: str) -> tuple[list[tuple[float, int, int]], int]:
        """Maximal segments (score, first word, end) in order, and the number of words.

        Ruzzo and Tompa's scan; only words of the lexicon can start a segment. Each held segment points to the nearest
        earlier one that starts from a smaller sum, which keeps the scan linear.
        """
        words = WORDS.findall(text.lower())
        held: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first word, end, pointer
        total, last = 0.0, 0
        for at, score in ((i, s) for i, s in enumerate(map(self.score, words)) if s is not None):
            total += DRIFT * (at - last)
            left, right, first, last = total, total + score, at, at + 1
            total = right
            earlier = len(held) - 1
            while True:
                while earlier >= 0 and held[earlier][0] >= left:
                    earlier = held[earlier][4]
                if earlier < 0 or held[earlier][1] >= right:
                    break
                at_segment = earlier
                left, _, first, _, earlier = held[at_segment]
                del held[at_segment:]
            held.append((left, right, first, last, earlier))
        return [(b - a, first, end) for a, b, first, end, _ in held], len(words)

    def surprise(self, text: str) -> float | None:
        """How unlikely the text's best segments are in clean text of its length; None without segments.

        For the r best segments this is rate * (sum of scores) - r * log(words) + log(r!), at the best r.
        """
        found, n = self.segments(text)
        total, best = 0.0, None
        for r, (score, _, _) in enumerate(sorted(found, reverse=True), 1):
            total += self.rate * score - math.log(n) + math.log(r)
            best = total if best is None else max(best, total)
        return best

    def probability(self, text: str) -> float:
        surprise = self.surprise(text)
        if surprise is None:
            return self.share
        return 1 / (1 + math.exp(-min(50.0, max(-50.0, self.offset + self.slope * surprise))))


def extreme_value_rate(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of E[exp(rate * score)] = 1 over the words of clean text."""
    low, high = 1e-6, 50.0
    for _ in range(80):
        rate = (low + high) / 2
        mean = (1 - shares.sum()) * math.exp(rate * DRIFT) + float(shares @ np.exp(np.minimum(rate * scores, 700)))
        low, high = (rate, high) if mean < 1 else (low, rate)
    return low


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit on rows of ``text`` and ``toxic`` (0 or 1); without a word that marks label 1 all texts score alike."""
    labelled = labelled.where("toxic IN (0, 1)").select("doc_id", "text", "toxic")
    counts = stored(word_counts(labelled))
    sums = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    all_clean, all_toxic = (float(x or 0) for x in sums)
    prior, all_prior = PRIOR * (F.col("clean") + F.col("toxic")), PRIOR * (all_clean + all_toxic)

    def odds(seen, everything: float):
        return F.log((seen + prior) / (F.lit(everything + all_prior) - seen - prior))

    ranked = counts.select(
        "word", "clean", (odds(F.col("toxic"), all_toxic) - odds(F.col("clean"), all_clean)).alias("score"),
        F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)).alias("spread"))
    lexicon = (ranked.where((F.col("score") >= LEAST_SCORE) & (F.col("score") >= LEAST_Z * F.col("spread")))
               .orderBy((F.col("score") / F.col("spread")).desc(), "word").limit(LEXICON).collect())
    model = ToxicityModel({row["word"]: row["score"] for row in lexicon})
    if lexicon:
        model.rate = extreme_value_rate(np.array([r["score"] for r in lexicon]),
                                        np.array([r["clean"] + 0.5 for r in lexicon]) / (all_clean + 1))
    share = CURVE_ROWS / max(1, labelled.count())
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    rows = _with_value(sample, model, "surprise", ("toxic",)).select("toxic", "surprise").collect()
    quiet = [r["toxic"] for r in rows if r["surprise"] is None]
    model.share = (sum(quiet) + 0.5) / (len(quiet) + 1)
    marked = [(r["surprise"], r["toxic"]) for r in rows if r["surprise"] is not None]
    if marked:
        model.slope, model.offset = fit_curve(*np.array(marked, float).T)
    return model


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a slight pull to zero."""
    design, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -50, 50)))
        slope = design.T @ (y - p) - 1e-2 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        weights += np.linalg.solve(curve, slope)
    return float(weights[0]), float(weights[1])


def _with_value(docs: DataFrame, model: ToxicityModel, value: str, keep: tuple[str, ...] = ()) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = getattr(shared.value, value)
            found = pa.array([score(text or "") for text in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", *keep)), found],
                                             ["doc_id", *keep, value])

    kinds = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in ("doc_id", *keep))
    return map_batches(docs.select("doc_id", *keep, "text"), run, f"{kinds}{value} double")


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``probability`` of being toxic, one row per input row; null and empty texts score alike."""
    return _with_value(docs, model, "probability")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents, by checksum of the key, is never trained on."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    scored = score_documents(docs, train(docs.join(small(labels), "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("probability").alias("score"),
                         (F.col("probability") >= 0.5).cast("int").alias("predicted"))
