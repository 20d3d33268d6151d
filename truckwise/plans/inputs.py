"""Derived inputs shared by the jobs: current readings, labels, splits, scored rows.

Each function takes the folder holding the tables (``<folder>/<name>.parquet``)
and returns a lazy DataFrame, so Catalyst can prune columns and push filters
down to the Parquet scans of whatever job uses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from truckwise.functions.columns import utc_instant
from truckwise.session import work_dir
from truckwise.sources import readings as R
from truckwise.sources import store

SPLITS = ("train", "valid", "test")
TEST_FROM = (2025, 7, 1)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def artifact_dir(spark: SparkSession, folder: str, kind: str) -> str:
    """The folder of one kind of artifact made from the readings as their files are now."""
    return work_dir(spark, folder, kind, store.fingerprint(spark, table_path(folder, "air_readings")))


def current_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every reading, with missing tokens and NaN as nulls."""
    return R.clean(R.latest_versions(table(spark, folder, "air_readings")))


def latest_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every reading, values exactly as stored."""
    return R.latest_versions(table(spark, folder, "air_readings"))


def label_expr() -> Column:
    """1 only for the exact text 'pos'; any variant or other value is 0."""
    return F.when(F.col(R.LABEL) == R.POSITIVE, 1).otherwise(0)


def split_expr() -> Column:
    """'train' is the history batch; the current batch splits at 2025-07-01 UTC into 'valid' and 'test'."""
    return (
        F.when(F.col("batch") == "history", "train")
        .when((F.col("batch") == "current") & (F.col("recorded_at") < utc_instant(*TEST_FROM)), "valid")
        .when(F.col("batch") == "current", "test")
    )


def labelled(readings: DataFrame) -> DataFrame:
    """Cleaned readings whose label is present, with ``label`` and ``split`` added."""
    return readings.where(F.col(R.LABEL).isNotNull()).withColumn("label", label_expr()).withColumn("split", split_expr())


def training_rows(readings: DataFrame, batch: str = "history") -> DataFrame:
    """Labelled readings of one batch: the table every profile is computed on."""
    return readings.where((F.col("batch") == batch) & F.col(R.LABEL).isNotNull())


def latest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per (model_version, reading_id) the latest non-null score (ties: larger score_id).

    The ``row_number`` filter lets Spark keep one row per key in each map
    task before the shuffle, so a reading scored very many times shuffles a
    handful of rows; the reduced scores then join the readings.
    """
    scores = table(spark, folder, "risk_scores").select("score_id", "reading_id", "model_version", "scored_at", "score")
    w = Window.partitionBy("model_version", "reading_id").orderBy(F.col("scored_at").desc(), F.col("score_id").desc())
    latest = scores.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    return latest.where(F.col("score").isNotNull())


def scored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each model version's latest score of a labelled reading, with label and split."""
    readings = labelled(current_readings(spark, folder)).select("reading_id", "label", "split")
    scores = latest_scores(spark, folder)
    return scores.join(readings, "reading_id", "inner").select(
        "model_version", "reading_id", "split", F.col("label").cast("int").alias("label"), "score", "scored_at"
    )
