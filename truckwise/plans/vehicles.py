"""One model-ready row per truck, from its master data, snapshots and repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.functions.columns import utc_year
from truckwise.operators import impute as I
from truckwise.plans import features as FE
from truckwise.plans.inputs import latest_raw_readings, table

KEY = "vehicle_id"
COLUMNS = ["commissioned", "readings", "entries", "total_cost", "air_cost", "fleet_code", "model", "status"]


def vehicle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each known truck's year of service start, number of snapshots and postings, costs and master data.

    Null where there is nothing to count or add up. A truck listed more than once gets one of its rows, the
    greatest. Counts and sums are merged before the shuffle, so a truck with a large share of the rows is no burden.
    """
    facts = ["commissioned", "fleet_code", "model", "status"]
    trucks = table(spark, folder, "vehicles").withColumn("commissioned", utc_year("commissioned_at"))
    trucks = trucks.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max(F.struct(*facts)).alias("facts"))
    readings = latest_raw_readings(spark, folder).groupBy(KEY).agg(F.count("reading_id").alias("readings"))
    amount = F.col("amount").cast("decimal(38,2)")
    in_air = F.lower(F.trim("system")) == "air"
    repairs = table(spark, folder, "repair_ledger").dropDuplicates(["entry_id"]).groupBy(KEY).agg(
        F.count("entry_id").alias("entries"), F.sum(amount).cast("double").alias("total_cost"),
        F.sum(F.when(in_air, amount)).cast("double").alias("air_cost"))
    # Postings without an entry_id count for nothing, and a count of nothing is null.
    repairs = repairs.withColumn("entries", F.nullif("entries", F.lit(0)))
    return trucks.select(KEY, "facts.*").join(readings, KEY, "left").join(repairs, KEY, "left").select(KEY, *COLUMNS)


def prepare_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """The truck table with gaps filled and one column of every strongly correlated pair dropped, in long form.

    Plans and drops follow the rules for sensor features, fitted on all trucks.
    """
    trucks = FE.Features(vehicle_rows(spark, folder), COLUMNS, KEY)
    gone = {dropped for dropped, _, _ in FE.drop_list(trucks)}
    numeric = {c: v for c, v in I.fill_values(FE.numeric_plan(trucks)).items() if c not in gone}
    return FE.filled_cells(trucks.rows, [KEY], numeric, I.fill_values(FE.categorical_plan(trucks)))
