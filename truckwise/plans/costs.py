"""Air-system maintenance cost jobs over the repair ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.operators import trend as T
from truckwise.plans.inputs import table

DEPOT = ["depot_id"]
ORIGIN = 2017
MODEL_COST = 19625.0
GROWTH = 1.0


def air_series(spark: SparkSession, folder: str, groups=DEPOT) -> DataFrame:
    return T.yearly_costs(T.air_ledger(table(spark, folder, "repair_ledger")), groups)


def yearly_cost_series(spark: SparkSession, folder: str) -> DataFrame:
    s = air_series(spark, folder)
    return s.select("depot_id", F.col("year").cast("int").alias("year"), "entries", F.col("cost").cast("decimal(22,2)").alias("cost"))


def cost_trend_fit(spark: SparkSession, folder: str, origin: int = ORIGIN) -> DataFrame:
    return T.fit_trends(air_series(spark, folder), DEPOT, origin)


def cost_projection(spark: SparkSession, folder: str, origin: int = ORIGIN, horizon: int = 2) -> DataFrame:
    series = air_series(spark, folder).persist()
    fits = T.fit_trends(series, DEPOT, origin)
    return T.project(series, fits, DEPOT, horizon, origin)


def savings_projection(spark: SparkSession, folder: str, model_cost: float = MODEL_COST, growth: float = GROWTH) -> DataFrame:
    proj = cost_projection(spark, folder)
    return T.savings(proj, DEPOT, model_cost, growth).select("depot_id", "year", "baseline", "model", "savings")


def savings_forecast(spark: SparkSession, folder: str, model_cost: float = MODEL_COST, growth: float = GROWTH,
                     origin: int = ORIGIN, horizon: int = 2) -> DataFrame:
    """Fleet-wide yearly air cost, its exponential trend, and savings against the model's expected cost."""
    series = air_series(spark, folder, []).withColumn("fleet", F.lit("all")).persist()
    fits = T.fit_trends(series, ["fleet"], origin)
    proj = T.project(series, fits, ["fleet"], horizon, origin)
    return T.savings(proj, ["fleet"], model_cost, growth).select("year", "baseline", "model", "savings", "actual")


YEARLY_COST_SERIES_SQL = """
WITH l AS (
  SELECT * FROM repair_ledger WHERE lower(trim(system)) = 'air' AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entry_id) = 1
)
SELECT depot_id, year(service_at AT TIME ZONE 'UTC')::INT AS year, count(*) AS entries, sum(amount)::DECIMAL(22, 2) AS cost
FROM l GROUP BY ALL"""
