"""Why a tree ensemble gives a row its score: exact Shapley values of every feature.

A feature that is unknown to a tree sends a row down both branches, weighted by the training rows that took
each. With this, what a leaf adds to a prediction is a product with one factor per feature on its path: 1 or 0 when the
feature is known (its value fits the path or doesn't), the share of training rows that fit when it isn't. The Shapley value
of a factor in a product is an integral over a polynomial, which Gauss-Legendre points give exactly. So one walk
down each tree finds all leaves, and each leaf adds its part for a whole batch of rows at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from truckwise.session import ship_by_value

# Python workers get these functions with the job; they need not have the package.
ship_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Leaf:
    """What a leaf adds to the log-odds, and per feature on its path: the values ``low < x <= high`` that fit, and
    the share of training rows that do."""

    value: float
    features: tuple[int, ...]
    low: tuple[float, ...]
    high: tuple[float, ...]
    share: tuple[float, ...]


def tree_leaves(nodes: dict, scale: float) -> Iterator[Leaf]:
    """The leaves of one tree; ``nodes`` holds MLlib's node records by their ``id``."""
    waiting = [(nodes[0], {})]
    while waiting:
        node, path = waiting.pop()
        if node["leftChild"] < 0:
            yield Leaf(scale * node["prediction"], tuple(path), *(tuple(side) for side in zip(*path.values())) if path
                       else ((), (), ()))
            continue
        feature, cut = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
        low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
        for side, bounds in (("leftChild", (low, min(high, cut))), ("rightChild", (max(low, cut), high))):
            child = nodes[node[side]]
            waiting.append((child, path | {feature: (*bounds, share * child["rawCount"] / node["rawCount"])}))


def model_leaves(spark: SparkSession, model: GBTClassificationModel, model_path: str) -> list[Leaf]:
    """All leaves of a saved model; their number is bounded by the model's settings."""
    trees: dict[int, dict] = {}
    for row in spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*").collect():
        trees.setdefault(row["treeID"], {})[row["id"]] = row
    # MLlib's probability of label 1 has twice the weighted sum of the trees as its log-odds.
    return [leaf for i, weight in enumerate(model.treeWeights) for leaf in tree_leaves(trees[i], 2 * weight)]


def base_value(leaves: Iterable[Leaf]) -> float:
    """The log-odds with every feature unknown."""
    return float(sum(leaf.value * np.prod(leaf.share) for leaf in leaves))


def shapley_values(leaves: Iterable[Leaf], values: np.ndarray) -> np.ndarray:
    """The contribution of every feature (column) to the log-odds of every row of ``values``."""
    found = np.zeros_like(values, float)
    for leaf in leaves:
        if not leaf.features:
            continue
        columns, share = list(leaf.features), np.array(leaf.share)
        own = values[:, columns]
        known = ((own > leaf.low) & (own <= leaf.high)).astype(float)
        # Exact for polynomials up to degree 2 * points - 1; here it is one less than the number of features.
        points, weights = np.polynomial.legendre.leggauss((len(columns) + 1) // 2)
        rest = np.zeros_like(known)
        for point, weight in zip((points + 1) / 2, weights / 2):
            factors = (1 - point) * share + point * known
            rest += weight * factors.prod(axis=1, keepdims=True) / factors
        found[:, columns] += leaf.value * (known - share) * rest
    return found


def explain(rows: DataFrame, keys: Sequence[str], features: Sequence[str], leaves: list[Leaf]) -> DataFrame:
    """One row per row of ``rows`` and feature: its ``value``, ``contribution``, the ``base`` of all rows, and ``rank``.

    The largest contribution has rank 1; equal ones rank by the feature's name.
    """
    keys, features, base = list(keys), list(features), base_value(leaves)
    by_name = sorted(range(len(features)), key=features.__getitem__)
    names = pa.array([features[i] for i in by_name])
    sent = rows.sparkSession.sparkContext.broadcast(leaves)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in features])
            parts = shapley_values(sent.value, values)[:, by_name]
            order = np.argsort(-parts, axis=1, kind="stable")
            ranks = np.empty_like(order)
            np.put_along_axis(ranks, order, np.arange(1, len(features) + 1)[None, :], axis=1)
            n = batch.num_rows
            repeated = pa.array(np.repeat(np.arange(n), len(features)))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(k).take(repeated) for k in keys], names.take(pa.array(np.tile(np.arange(len(features)), n))),
                 pa.array(values[:, by_name].ravel()), pa.array(parts.ravel()), pa.array(np.full(parts.size, base)),
                 pa.array(ranks.ravel().astype(np.int32))],
                [*keys, "feature", "value", "contribution", "base", "rank"])

    kept = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.select(*keys, *features).mapInArrow(
        run, f"{kept}, feature string, value double, contribution double, base double, rank int")
