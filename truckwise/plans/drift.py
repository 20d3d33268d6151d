"""Has the fleet's data moved away from what the model was trained on?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.functions.columns import utc_date
from truckwise.operators import drift as D
from truckwise.operators import profile as P
from truckwise.plans.inputs import current_readings, training_rows
from truckwise.plans.profiling import STATS_SQL, long_sql
from truckwise.sources import readings as R


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor feature's distance from the training rows, for every month of the current batch.

    A distance near 0 means that the month's values are spread as in training, 1 that they have nothing in common.
    Features keep the kind they had in training: numbers are compared by their distribution, categories by share.
    """
    readings = current_readings(spark, folder)
    training = training_rows(readings)
    kinds = {r["feature"]: r["kind"] for r in P.column_stats(P.unpivot(training, R.FEATURES)).collect()}
    month = F.trunc(utc_date("recorded_at"), "month")
    current = readings.where("batch = 'current'").withColumn("period", month)
    # One row per month.
    months = {r["period"]: r["count"] for r in current.groupBy("period").count().orderBy("period").collect()}
    if not months:
        return spark.createDataFrame([], "feature string, month date, readings bigint, missing_pct double, "
                                         "missing_diff double, distance double")
    rows = training.withColumn("period", F.lit(None).cast("date")).unionByName(current)
    categories = F.col("feature").isin([f for f, kind in kinds.items() if kind == P.CATEGORICAL])
    cells = P.unpivot(rows, R.FEATURES, ["period"]).select(
        "period", "feature", F.when(~categories, F.col("num")).alias("num"), F.when(categories, F.col("text")).alias("text"))
    counts = spark.createDataFrame(list(months.items()), "month date, readings bigint")
    return D.distances(cells, list(months)).withColumnRenamed("period", "month").join(F.broadcast(counts), "month").select(
        "feature", "month", "readings", "missing_pct", "missing_diff", "distance")


# The same result in plain SQL, run on DuckDB by the tests.
FEATURE_DRIFT_SQL = STATS_SQL + f""",
cur AS (SELECT *, date_trunc('month', recorded_at AT TIME ZONE 'UTC')::DATE AS month FROM c WHERE batch = 'current'),
cells AS (
  SELECT feature, month, CASE WHEN coalesce(kind, 'binary') <> 'categorical' THEN l.num END AS num,
         CASE WHEN kind = 'categorical' THEN l.text END AS text
  FROM (SELECT feature, NULL::DATE AS month, num, text FROM long WHERE feature <> 'class' UNION ALL
        SELECT feature, month, num, text FROM ({long_sql("cur", R.FEATURES, ", month")})) l
  LEFT JOIN stats USING (feature)
),
sides AS (SELECT feature, month, count(*) AS readings, count(num) + count(text) AS n FROM cells GROUP BY ALL),
months AS (SELECT DISTINCT month FROM cur),
points AS (SELECT DISTINCT feature, num, text FROM cells WHERE num IS NOT NULL OR text IS NOT NULL),
grid AS (SELECT * FROM points, (SELECT month FROM months UNION ALL SELECT NULL)),
shares AS (
  SELECT g.feature, g.month, g.num, g.text, coalesce(k.k, 0) / nullif(s.n, 0)::DOUBLE AS share
  FROM grid g JOIN sides s ON s.feature = g.feature AND s.month IS NOT DISTINCT FROM g.month
  LEFT JOIN (SELECT feature, month, num, text, count(*) AS k FROM cells GROUP BY ALL) k
    ON k.feature = g.feature AND k.month IS NOT DISTINCT FROM g.month
       AND k.num IS NOT DISTINCT FROM g.num AND k.text IS NOT DISTINCT FROM g.text
),
totals AS (
  SELECT *, CASE WHEN text IS NULL THEN sum(share) OVER (PARTITION BY feature, month ORDER BY num) ELSE share END AS f FROM shares
),
gaps AS (
  SELECT a.feature, a.month, CASE WHEN count(a.text) > 0 THEN sum(abs(a.f - b.f)) / 2 ELSE max(abs(a.f - b.f)) END AS distance
  FROM totals a JOIN totals b ON a.feature = b.feature AND a.num IS NOT DISTINCT FROM b.num
    AND a.text IS NOT DISTINCT FROM b.text AND b.month IS NULL
  WHERE a.month IS NOT NULL GROUP BY ALL
)
SELECT s.feature, s.month, s.readings, 100e0 * (s.readings - s.n) / s.readings AS missing_pct,
       100e0 * (s.readings - s.n) / s.readings - 100e0 * (t.readings - t.n) / t.readings AS missing_diff, distance
FROM sides s LEFT JOIN sides t ON t.feature = s.feature AND t.month IS NULL
LEFT JOIN gaps g ON g.feature = s.feature AND g.month = s.month
WHERE s.month IS NOT NULL"""
