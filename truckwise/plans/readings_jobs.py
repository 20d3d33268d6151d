"""Row-level jobs on the readings: reading, cleaning, labels, feature arrays and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.functions.columns import parse_number
from truckwise.operators.evaluation import DEFAULT_COSTS, Costs
from truckwise.plans.inputs import (
    current_readings,
    label_expr,
    labelled,
    latest_raw_readings,
    table,
    table_path,
    training_rows,
)
from truckwise.session import work_dir
from truckwise.sources import readings as R

DEFAULT_DROP_LIST = ("kb_000", "kd_000", "ke_000", "kh_001")


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored snapshot, repeats included, checked against the declared schema."""
    return R.read_readings(spark, table_path(folder, "air_readings"))


def write_clean_readings(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the cleaned readings table (latest version per reading) to ``target`` and return it.

    The write overwrites the whole target, so a rerun, or a restart after a
    stop, leaves exactly one row per reading.
    """
    cleaned = R.clean(R.latest_versions(R.read_raw(spark, source)))
    cleaned.write.mode("overwrite").parquet(target)
    return spark.read.schema(R.SCHEMA).parquet(target)


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    target = work_dir(spark, folder, "readings_clean")
    return write_clean_readings(spark, table_path(folder, "air_readings"), target)


def normalize_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Profiler tokens ('', 'na', 'NA') in the label and text features, and NaN in numbers, become null."""
    cols = ["reading_id", R.LABEL] + R.FEATURES
    return R.normalize_profiler_missing(latest_raw_readings(spark, folder).select(*cols))


def coerce_numeric(spark: SparkSession, folder: str, columns=("kt_000", "ku_000")) -> DataFrame:
    """Number-like text parsed as doubles; anything else, missing tokens included, becomes null."""
    raw = latest_raw_readings(spark, folder)
    return raw.select("reading_id", *[parse_number(c).alias(c) for c in columns])


def drop_unlabeled(spark: SparkSession, folder: str) -> DataFrame:
    return current_readings(spark, folder).where(F.col(R.LABEL).isNotNull()).select("reading_id", "batch", R.LABEL)


def encode_label(spark: SparkSession, folder: str) -> DataFrame:
    lab = current_readings(spark, folder).where(F.col(R.LABEL).isNotNull())
    return lab.select("reading_id", R.LABEL, label_expr().alias("label"))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 26 double features of every labelled reading as one ordered array (nulls kept as null elements)."""
    lab = labelled(current_readings(spark, folder))
    return lab.select("reading_id", "label", F.array(*[F.col(c) for c in R.DOUBLE_FEATURES]).alias("features"))


def apply_drop_list(spark: SparkSession, folder: str, dropped=DEFAULT_DROP_LIST) -> DataFrame:
    """Every reading with the given columns removed; absent names are ignored."""
    return latest_raw_readings(spark, folder).drop(*dropped)


def class_weights(spark: SparkSession, folder: str, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Weight FN cost / FP cost for repair-needed training rows and 1 for the rest."""
    train = training_rows(current_readings(spark, folder))
    label = label_expr()
    return train.select("reading_id", label.alias("label"),
                        F.when(label == 1, F.lit(costs.weight_ratio())).otherwise(F.lit(1.0)).alias("weight"))


def latest_per_vehicle(readings: DataFrame, columns=("reading_id", "recorded_at", R.LABEL)) -> DataFrame:
    """Each vehicle's newest reading (greatest recorded_at, ties to the greater reading_id).

    ``max_by`` is a hash aggregate, so a vehicle holding a large share of all
    readings is reduced map-side instead of landing whole in one task.
    """
    picked = readings.groupBy("vehicle_id").agg(
        F.max_by(F.struct(*columns), F.struct("recorded_at", "reading_id")).alias("_r"))
    return picked.select("vehicle_id", "_r.*")


def with_home_depot(df: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Add the vehicle's home ``depot_id`` and ``depot_name``; both null when the vehicle or its depot is unknown."""
    vehicles = table(spark, folder, "vehicles").select("vehicle_id", F.col("depot_id").alias("_home"))
    depots = table(spark, folder, "depots").select("depot_id", "depot_name")
    homed = df.join(vehicles, "vehicle_id", "left")
    return homed.join(depots, homed["_home"] == depots["depot_id"], "left").drop("_home")


def vehicle_latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    latest = latest_per_vehicle(latest_raw_readings(spark, folder))
    return with_home_depot(latest, spark, folder).select(
        "vehicle_id", "reading_id", "recorded_at", R.LABEL, "depot_id", "depot_name")


# ---------------------------------------------------------------------------
# The same results in plain SQL, run on DuckDB by the tests.

def _plain_sql():
    from truckwise.plans.profiling import CLEAN_SQL, sql_list, sql_parse
    from truckwise.functions.columns import PROFILER_MISSING_TOKENS

    latest = """
WITH latest AS (
  SELECT * FROM air_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1
)"""
    prof = []
    for c in ["reading_id", R.LABEL] + R.FEATURES:
        if c in R.STRING_COLUMNS:
            prof.append(f"CASE WHEN {c} IN ({sql_list(PROFILER_MISSING_TOKENS)}) THEN NULL ELSE {c} END AS {c}")
        elif c in R.DOUBLE_FEATURES:
            prof.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
        else:
            prof.append(c)
    drop_cols = [c for c in R.COLUMNS if c not in DEFAULT_DROP_LIST]
    return {
        "INGEST_READINGS_SQL": CLEAN_SQL + "\nSELECT * FROM c",
        "NORMALIZE_MISSING_SQL": latest + "\nSELECT " + ", ".join(prof) + " FROM latest",
        "COERCE_NUMERIC_SQL": latest + f"\nSELECT reading_id, {sql_parse('kt_000')} AS kt_000, {sql_parse('ku_000')} AS ku_000 FROM latest",
        "DROP_UNLABELED_SQL": CLEAN_SQL + "\nSELECT reading_id, batch, class FROM c WHERE class IS NOT NULL",
        "ENCODE_LABEL_SQL": CLEAN_SQL + "\nSELECT reading_id, class, CASE WHEN class = 'pos' THEN 1 ELSE 0 END AS label FROM c WHERE class IS NOT NULL",
        "APPLY_DROP_LIST_SQL": latest + "\nSELECT " + ", ".join(drop_cols) + " FROM latest",
        "CLASS_WEIGHTS_SQL": CLEAN_SQL + """
SELECT reading_id, CASE WHEN class = 'pos' THEN 1 ELSE 0 END AS label, CASE WHEN class = 'pos' THEN 50.0e0 ELSE 1.0e0 END AS weight
FROM c WHERE batch = 'history' AND class IS NOT NULL""",
        "VEHICLE_LATEST_READING_SQL": latest + """,
v AS (
  SELECT vehicle_id, reading_id, recorded_at, class FROM latest
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY recorded_at DESC, reading_id DESC) = 1
)
SELECT v.vehicle_id, v.reading_id, v.recorded_at, v.class, d.depot_id, d.depot_name
FROM v LEFT JOIN vehicles ve ON ve.vehicle_id = v.vehicle_id LEFT JOIN depots d ON d.depot_id = ve.depot_id""",
    }


_SQL = _plain_sql()
INGEST_READINGS_SQL = _SQL["INGEST_READINGS_SQL"]
NORMALIZE_MISSING_SQL = _SQL["NORMALIZE_MISSING_SQL"]
COERCE_NUMERIC_SQL = _SQL["COERCE_NUMERIC_SQL"]
DROP_UNLABELED_SQL = _SQL["DROP_UNLABELED_SQL"]
ENCODE_LABEL_SQL = _SQL["ENCODE_LABEL_SQL"]
APPLY_DROP_LIST_SQL = _SQL["APPLY_DROP_LIST_SQL"]
CLASS_WEIGHTS_SQL = _SQL["CLASS_WEIGHTS_SQL"]
VEHICLE_LATEST_READING_SQL = _SQL["VEHICLE_LATEST_READING_SQL"]
