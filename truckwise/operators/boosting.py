"""Cost-weighted gradient-boosted trees with MLlib, and a seeded cost-driven search.

Training is ``GBTClassifier`` on binary log-loss with a row weight column;
MLlib distributes every tree level across the cluster.  The search draws each
trial's settings from its own seeded generator, so trial ``k`` has the same
settings whether the search ran straight through or was restarted, and
trials can run concurrently.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.operators.evaluation import DEFAULT_COSTS, Costs

SEED = 42
MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class Settings:
    """One point of the search space, named after the GBTClassifier parameters it sets."""

    max_iter: int = 100
    step_size: float = 0.1
    max_depth: int = 5
    min_instances: int = 1
    subsample: float = 1.0
    feature_fraction: float = 1.0
    min_info_gain: float = 0.0

    def as_row(self) -> dict:
        return asdict(self)


@dataclass(frozen=True)
class SearchSpace:
    """Rounds 50-500, step 0.01-0.3 (log), depth 2-6, rows per leaf 5-100, subsample and feature fraction
    0.5-1, minimum split gain 1e-8-10 (log)."""

    rounds: tuple[int, int] = (50, 500)
    step: tuple[float, float] = (0.01, 0.3)
    depth: tuple[int, int] = (2, 6)
    leaf_rows: tuple[int, int] = (5, 100)
    subsample: tuple[float, float] = (0.5, 1.0)
    feature_fraction: tuple[float, float] = (0.5, 1.0)
    min_gain: tuple[float, float] = (1e-8, 10.0)

    def draw(self, seed: int, trial: int) -> Settings:
        """Settings of one trial, from a generator seeded by (seed, trial) alone."""
        rng = np.random.default_rng([seed, trial])

        def log_uniform(lo: float, hi: float) -> float:
            return float(math.exp(rng.uniform(math.log(lo), math.log(hi))))

        return Settings(
            max_iter=int(rng.integers(self.rounds[0], self.rounds[1] + 1)),
            step_size=log_uniform(*self.step),
            max_depth=int(rng.integers(self.depth[0], self.depth[1] + 1)),
            min_instances=int(rng.integers(self.leaf_rows[0], self.leaf_rows[1] + 1)),
            subsample=float(rng.uniform(*self.subsample)),
            feature_fraction=float(rng.uniform(*self.feature_fraction)),
            min_info_gain=log_uniform(*self.min_gain),
        )


def weight_column(label: str = "label", costs: Costs = DEFAULT_COSTS) -> Column:
    """FN cost / FP cost for label 1, 1 for label 0."""
    return F.when(F.col(label) == 1, F.lit(costs.weight_ratio())).otherwise(F.lit(1.0))


def classifier(settings: Settings, weighted: bool = True, seed: int = SEED) -> GBTClassifier:
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label", lossType="logistic", seed=seed,
        maxIter=settings.max_iter, stepSize=settings.step_size, maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_instances, subsamplingRate=settings.subsample,
        featureSubsetStrategy="all" if settings.feature_fraction >= 1.0 else repr(float(settings.feature_fraction)),
        # Trees are shallow: finding a row's node again costs less than keeping it for every row and level.
        minInfoGain=settings.min_info_gain, cacheNodeIds=False,
    )
    if weighted:
        gbt.setWeightCol("weight")
    return gbt


def arranged(rows: DataFrame, key: str = "reading_id") -> DataFrame:
    """The rows in partitions and an order that depend on the rows alone.

    MLlib draws row samples per partition, so a fit repeats only on equal partitions.
    """
    partitions = max(MIN_PARTITIONS, math.ceil(rows.count() / ROWS_PER_PARTITION))
    return rows.repartition(partitions, key).sortWithinPartitions(key)


def fit(train: DataFrame, settings: Settings, weighted: bool = True, seed: int = SEED) -> GBTClassificationModel:
    """Fit on rows with ``reading_id``, ``features``, ``label`` and ``weight``.

    The same rows, settings and seed give the same model however the rows are stored.
    """
    return classifier(settings, weighted, seed).fit(arranged(train))


def positive_score(model: GBTClassificationModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``score``, the probability of label 1."""
    scored = model.transform(df)
    return scored.select(*keep, vector_to_array("probability")[1].alias("score"))


def class_probabilities(model: GBTClassificationModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    scored = model.transform(df).select(*keep, vector_to_array("probability").alias("_p"))
    return scored.select(*keep, F.col("_p")[0].alias("p_neg"), F.col("_p")[1].alias("p_pos"))


def split_counts(spark: SparkSession, model_path: str) -> DataFrame:
    """Number of split nodes per feature index over all trees of a saved model."""
    data = spark.read.parquet(f"{model_path}/data").select("nodeData.*")
    return data.where(F.col("leftChild") >= 0).groupBy(F.col("split.featureIndex").alias("feature_index")).agg(
        F.count(F.lit(1)).alias("importance"))


def round_curve(model: GBTClassificationModel, rows: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Per boosting round i: mean log-loss (unweighted) and cost at score > 0.5 of the first i trees.

    Each tree's prediction comes from MLlib; the running margins are built in
    one pass over the trees, and the per-round sums are one grouped aggregate.
    """
    scored = rows.select("label", "features")
    for i, tree in enumerate(model.trees):
        scored = tree.copy().setPredictionCol(f"_t{i}").transform(scored)
    contrib = F.array(*[F.lit(float(w)) * F.col(f"_t{i}") for i, w in enumerate(model.treeWeights)])
    start = F.struct(F.lit(0.0).alias("s"), F.array().cast("array<double>").alias("m"))
    margins = F.aggregate(
        contrib, start,
        lambda acc, x: F.struct((acc["s"] + x).alias("s"), F.concat(acc["m"], F.array(acc["s"] + x)).alias("m")),
        lambda acc: acc["m"])
    per_round = scored.select("label", F.posexplode(margins).alias("i", "m"))
    m, y = F.col("m"), F.col("label")
    # MLlib's probability of label 1 is 1 / (1 + exp(-2 margin)).
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * m))
    # -log p = log(1 + exp(-2m)) and -log(1 - p) = log(1 + exp(2m)), finite for any margin.
    loss = F.when(y == 1, F.log1p(F.exp(F.lit(-2.0) * m))).otherwise(F.log1p(F.exp(F.lit(2.0) * m)))
    pred = p > 0.5
    agg = per_round.groupBy("i").agg(
        F.avg(loss).alias("logloss"),
        (F.lit(costs.tp) * F.count_if(pred & (y == 1)) + F.lit(costs.fp) * F.count_if(pred & (y == 0))
         + F.lit(costs.fn) * F.count_if(~pred & (y == 1))).cast("double").alias("cost"))
    return agg.select((F.col("i") + 1).cast("int").alias("round"), "logloss", "cost")
