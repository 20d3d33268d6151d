"""Jobs that look back along each truck's history: features for a snapshot, warnings before a breakdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.functions.columns import MICROS_PER_DAY
from truckwise.operators import evaluation as E
from truckwise.operators import timeline as TL
from truckwise.plans.inputs import current_readings, latest_raw_readings, table
from truckwise.sources import readings as R


def air_work(spark: SparkSession, folder: str) -> DataFrame:
    """Air-system postings of known trucks, one row per ``entry_id``."""
    ledger = table(spark, folder, "repair_ledger").where(
        (F.lower(F.trim("system")) == "air") & F.col("vehicle_id").isNotNull())
    return ledger.select("entry_id", "vehicle_id", "service_at", "posted_at", "kind", "amount").dropDuplicates(["entry_id"])


def _days(later: str, earlier: str) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_DAY)


def history_features(spark: SparkSession, folder: str, piece_rows: int = TL.PIECE_ROWS) -> DataFrame:
    """Every snapshot beside what was known of its truck when it was taken.

    That is the time since the truck's previous snapshot, each sensor's change since its last known value, and the
    air-system work booked by then: number of postings, their cost, and the time since the last service.
    Later snapshots and later postings never change a row.
    """
    readings = current_readings(spark, folder).select(
        "vehicle_id", F.col("recorded_at").alias("at"), F.lit(0).alias("booked"), F.col("reading_id").alias("id"),
        "recorded_at", *R.DOUBLE_FEATURES)
    # A posting counts for snapshots after it, not for one of the same instant: it comes behind.
    work = air_work(spark, folder).select(
        "vehicle_id", F.col("posted_at").alias("at"), F.lit(1).alias("booked"), F.col("entry_id").alias("id"),
        "service_at", "amount")
    state = {"last_reading": (TL.LAST, "recorded_at"), "air_entries": (TL.SUM, "booked"), "air_cost": (TL.SUM, "amount"),
             "last_service": (TL.MAX, "service_at")} | {f"{f}_before": (TL.LAST, f) for f in R.DOUBLE_FEATURES}
    known = TL.state_before(readings.unionByName(work, allowMissingColumns=True), ["vehicle_id"],
                            ["at", "booked", "id"], state, piece_rows)
    return known.where("booked = 0").select(
        F.col("id").alias("reading_id"), "vehicle_id", "recorded_at",
        _days("recorded_at", "last_reading").alias("days_since_reading"),
        F.coalesce("air_entries", F.lit(0)).cast("long").alias("air_entries"),
        F.coalesce("air_cost", F.lit(0)).cast("decimal(22,2)").alias("air_cost"),
        _days("recorded_at", "last_service").alias("days_since_air_service"),
        *[(F.col(f) - F.col(f"{f}_before")).alias(f"{f}_change") for f in R.DOUBLE_FEATURES])


def breakdown_warnings(spark: SparkSession, folder: str, threshold: float = E.PUBLISHED_THRESHOLD,
                       piece_rows: int = TL.PIECE_ROWS) -> DataFrame:
    """For every deployed model, each air-system breakdown since its first score and the truck's last score before it.

    A score made at the breakdown or later doesn't count. ``warned`` says whether the score reached ``threshold``.
    """
    readings = latest_raw_readings(spark, folder).select("reading_id", "vehicle_id")
    scores = (table(spark, folder, "risk_scores").where("score IS NOT NULL").join(readings, "reading_id").select(
        "model_version", "vehicle_id", F.col("scored_at").alias("at"), F.lit(1).alias("scored"), F.col("score_id").alias("id"),
        F.struct("reading_id", "scored_at", "score").alias("latest")))
    # One row per deployed model.
    versions = scores.groupBy("model_version").agg(F.min(F.unix_micros("at")).alias("since")).collect()
    since = F.array(*[F.struct(F.lit(v["model_version"]).alias("model_version"), F.lit(v["since"]).alias("since"))
                      for v in versions]).cast("array<struct<model_version string, since long>>")
    breakdowns = air_work(spark, folder).where("kind = 'breakdown'").select("*", F.explode(since).alias("v")).where(
        F.unix_micros("service_at") > F.col("v.since")).select(
        "v.model_version", "vehicle_id", F.col("service_at").alias("at"), F.lit(0).alias("scored"),
        F.col("entry_id").alias("id"), "amount")
    known = TL.state_before(breakdowns.unionByName(scores, allowMissingColumns=True), ["model_version", "vehicle_id"],
                            ["at", "scored", "id"], {"before": (TL.LAST, "latest")}, piece_rows)
    return known.where("scored = 0").select(
        "model_version", F.col("id").alias("entry_id"), "vehicle_id", F.col("at").alias("service_at"), "amount",
        "before.reading_id", "before.scored_at", "before.score",
        F.coalesce(F.col("before.score") >= threshold, F.lit(False)).alias("warned"))


# ---------------------------------------------------------------------------
# The same results in plain SQL, run on DuckDB by the tests.

_LATEST_SQL = """
WITH r AS (
  SELECT * FROM air_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1
),
l AS (
  SELECT * FROM repair_ledger WHERE lower(trim(system)) = 'air' AND vehicle_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entry_id) = 1
)"""

HISTORY_FEATURES_SQL = _LATEST_SQL + f""",
f AS (SELECT reading_id, vehicle_id, recorded_at,
  {", ".join(f"CASE WHEN NOT isnan({f}) THEN {f} END AS {f}" for f in R.DOUBLE_FEATURES)} FROM r),
work AS (
  SELECT reading_id, count(*) AS n, sum(amount) AS cost, max(service_at) AS served
  FROM r JOIN l ON l.vehicle_id = r.vehicle_id AND posted_at < recorded_at GROUP BY reading_id
)
SELECT reading_id, vehicle_id, recorded_at,
  epoch_us(recorded_at - lag(recorded_at) OVER (PARTITION BY vehicle_id ORDER BY recorded_at, reading_id)) / 86400e6
    AS days_since_reading,
  coalesce(n, 0) AS air_entries, coalesce(cost, 0)::DECIMAL(22, 2) AS air_cost,
  epoch_us(recorded_at - served) / 86400e6 AS days_since_air_service,
  {", ".join(f"{f} - last_value({f} IGNORE NULLS) OVER w AS {f}_change" for f in R.DOUBLE_FEATURES)}
FROM f LEFT JOIN work USING (reading_id)
WINDOW w AS (PARTITION BY vehicle_id ORDER BY recorded_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

BREAKDOWN_WARNINGS_SQL = _LATEST_SQL + f""",
s AS (SELECT s.*, r.vehicle_id FROM risk_scores s JOIN r USING (reading_id) WHERE score IS NOT NULL),
b AS (
  SELECT model_version, entry_id, vehicle_id, service_at, amount
  FROM l JOIN (SELECT model_version, min(scored_at) AS since FROM s GROUP BY model_version) ON service_at > since
  WHERE kind = 'breakdown'
)
SELECT b.model_version, entry_id, b.vehicle_id, service_at, amount, reading_id, scored_at, score,
       coalesce(score >= {E.PUBLISHED_THRESHOLD}e0, false) AS warned
FROM b LEFT JOIN s ON s.model_version = b.model_version AND s.vehicle_id = b.vehicle_id AND scored_at < service_at
QUALIFY row_number() OVER (PARTITION BY b.model_version, entry_id ORDER BY scored_at DESC NULLS LAST, score_id DESC) = 1"""
