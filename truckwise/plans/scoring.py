"""Jobs that evaluate the risk scores of models already in service.

Every job starts from ``scored_readings``: each model version's latest score
of a labelled reading.  The ``*_SQL`` constants state the same results in
plain SQL over the raw tables; the test suite runs them on DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.functions.columns import READER_MISSING_TOKENS, utc_date
from truckwise.operators import evaluation as E
from truckwise.plans.inputs import current_readings, labelled, latest_scores, scored_readings as _scored
from truckwise.plans.readings_jobs import with_home_depot

VERSION = ["model_version"]
VERSION_SPLIT = ["model_version", "split"]


def _tokens_sql() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in READER_MISSING_TOKENS)


READINGS_SQL = f"""
WITH r AS (
  SELECT * FROM air_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1
),
lab AS (
  SELECT reading_id, vehicle_id, recorded_at, batch,
         CASE WHEN class = 'pos' THEN 1 ELSE 0 END AS label,
         CASE WHEN batch = 'history' THEN 'train'
              WHEN batch = 'current' AND recorded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'valid'
              WHEN batch = 'current' THEN 'test' END AS split
  FROM r WHERE class IS NOT NULL AND class NOT IN ({_tokens_sql()})
)"""

SCORED_SQL = READINGS_SQL + """,
s AS (
  SELECT * FROM risk_scores
  QUALIFY row_number() OVER (PARTITION BY model_version, reading_id ORDER BY scored_at DESC, score_id DESC) = 1
),
scored AS (
  SELECT s.model_version, s.reading_id, lab.split, lab.label, s.score, s.scored_at
  FROM s JOIN lab USING (reading_id) WHERE s.score IS NOT NULL
)"""

_COUNTS_SQL = """
  count(*) FILTER (WHERE label = 1 AND p = 1) AS tp,
  count(*) FILTER (WHERE label = 0 AND p = 1) AS fp,
  count(*) FILTER (WHERE label = 1 AND p = 0) AS fn,
  count(*) FILTER (WHERE label = 0 AND p = 0) AS tn"""

SCORED_READINGS_SQL = SCORED_SQL + "\nSELECT model_version, reading_id, split, label, score, scored_at FROM scored"

DECISION_COST_SQL = SCORED_SQL + f"""
SELECT model_version, tp, fp, fn, tn, 25 * tp + 10 * fp + 500 * fn AS cost FROM (
  SELECT model_version, {_COUNTS_SQL}
  FROM (SELECT *, CASE WHEN score > 0.5e0 THEN 1 ELSE 0 END AS p FROM scored) GROUP BY model_version)"""

CONFUSION_MATRIX_SQL = SCORED_SQL + """
SELECT v.model_version, c.actual, c.predicted, count(x.reading_id) AS count
FROM (SELECT DISTINCT model_version FROM scored) v
CROSS JOIN (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(actual, predicted)
LEFT JOIN (SELECT *, CASE WHEN score >= 0.021e0 THEN 1 ELSE 0 END AS p FROM scored) x
  ON x.model_version = v.model_version AND x.label = c.actual AND x.p = c.predicted
GROUP BY ALL"""

ACCURACY_SQL = SCORED_SQL + """
SELECT model_version, count(*) AS rows,
       avg(CASE WHEN (score >= 0.021e0) = (label = 1) THEN 1.0e0 ELSE 0.0e0 END) AS accuracy
FROM scored GROUP BY model_version"""

CLASSIFICATION_REPORT_SQL = SCORED_SQL + f"""
, c AS (
  SELECT model_version, {_COUNTS_SQL}
  FROM (SELECT *, CASE WHEN score >= 0.021e0 THEN 1 ELSE 0 END AS p FROM scored) GROUP BY model_version
), m AS (
  SELECT model_version, tp, fp, fn, tn,
    coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0) AS p1, coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0) AS r1,
    coalesce(tn / nullif(tn + fn, 0)::DOUBLE, 0) AS p0, coalesce(tn / nullif(tn + fp, 0)::DOUBLE, 0) AS r0
  FROM c
), f AS (
  SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
         tp + fn AS s1, tn + fp AS s0 FROM m
)
SELECT model_version, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model_version, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f
UNION ALL SELECT model_version, 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
                 (f0 * s0 + f1 * s1) / (s0 + s1), s0 + s1 FROM f"""

APPLY_THRESHOLD_SQL = SCORED_SQL + """
SELECT model_version, reading_id, label, score,
       CASE WHEN score >= 0.021e0 THEN 1 ELSE 0 END AS prediction,
       CASE WHEN score > 0.5e0 THEN 1 ELSE 0 END AS prediction_strict
FROM scored"""

ROC_CURVE_SQL = SCORED_SQL + """
, d AS (
  SELECT model_version, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY ALL
), t AS (
  SELECT model_version, sum(pos) AS P, sum(neg) AS N FROM d GROUP BY ALL
), c AS (
  SELECT d.model_version, d.score,
         row_number() OVER (PARTITION BY d.model_version ORDER BY d.score DESC) AS point,
         sum(pos) OVER (PARTITION BY d.model_version ORDER BY d.score DESC) AS pos_ge,
         sum(neg) OVER (PARTITION BY d.model_version ORDER BY d.score DESC) AS neg_ge
  FROM d
)
SELECT model_version, 0 AS point, NULL::DOUBLE AS threshold, 0.0e0 AS fpr, 0.0e0 AS tpr FROM t
UNION ALL
SELECT c.model_version, c.point::INT, c.score, neg_ge / nullif(N, 0)::DOUBLE, pos_ge / nullif(P, 0)::DOUBLE
FROM c JOIN t USING (model_version)"""

_AUC_BODY = """
  SELECT {keys}, P AS positives, N AS negatives,
         CASE WHEN P > 0 AND N > 0 THEN (rank_sum - P * (P + 1) / 2.0e0) / (P::DOUBLE * N) END AS auc
  FROM (
    SELECT {keys}, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N,
           coalesce(sum(avg_rank) FILTER (WHERE label = 1), 0) AS rank_sum
    FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2.0e0 AS avg_rank FROM scored)
    GROUP BY {keys})"""

ROC_AUC_SQL = SCORED_SQL + "\n" + _AUC_BODY.format(keys="model_version")

_CURVE_SQL = SCORED_SQL + """
, g AS (SELECT i::INT AS grid_index, 0.001e0 + i * 0.0005e0 AS threshold FROM range(198) r(i)),
curve AS (
  SELECT model_version, split, grid_index, threshold,
         count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp,
         count(*) FILTER (WHERE label = 0 AND score >= threshold) AS fp,
         count(*) FILTER (WHERE label = 1 AND score < threshold) AS fn,
         count(*) FILTER (WHERE label = 0 AND score < threshold) AS tn
  FROM scored CROSS JOIN g GROUP BY ALL
), costed AS (SELECT *, 25 * tp + 10 * fp + 500 * fn AS cost FROM curve),
best AS (
  SELECT * FROM costed WHERE split = 'valid'
  QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY cost, grid_index) = 1
)"""

COST_CURVE_SQL = _CURVE_SQL + "\nSELECT model_version, split, grid_index, threshold, tp, fp, fn, tn, cost FROM costed"

OPTIMAL_THRESHOLD_SQL = _CURVE_SQL + "\nSELECT model_version, grid_index, threshold, tp, fp, fn, tn, cost FROM best"

EVALUATE_SQL = _CURVE_SQL + """
, te AS (
  SELECT s.*, b.threshold AS t FROM scored s JOIN best b USING (model_version) WHERE s.split = 'test'
), c AS (
  SELECT model_version, any_value(t) AS threshold,
         count(*) FILTER (WHERE label = 1 AND score >= t) AS tp, count(*) FILTER (WHERE label = 0 AND score >= t) AS fp,
         count(*) FILTER (WHERE label = 1 AND score < t) AS fn, count(*) FILTER (WHERE label = 0 AND score < t) AS tn
  FROM te GROUP BY model_version
), a AS (
  SELECT model_version,
         CASE WHEN P > 0 AND N > 0 THEN (rank_sum - P * (P + 1) / 2.0e0) / (P::DOUBLE * N) END AS auc
  FROM (
    SELECT model_version, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N,
           coalesce(sum(avg_rank) FILTER (WHERE label = 1), 0) AS rank_sum
    FROM (SELECT *, rank() OVER (PARTITION BY model_version ORDER BY score)
                    + (count(*) OVER (PARTITION BY model_version, score) - 1) / 2.0e0 AS avg_rank FROM te)
    GROUP BY model_version)
), m AS (
  SELECT c.*, coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0) AS precision,
         coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0) AS recall FROM c
)
SELECT model_version, threshold, tp, fp, fn, tn, 25 * tp + 10 * fp + 500 * fn AS cost,
       (tp + tn) / (tp + fp + fn + tn)::DOUBLE AS accuracy, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, a.auc
FROM m JOIN a USING (model_version)"""

SCORE_VERSION_COMPARISON_SQL = SCORED_SQL + """
, auc AS (""" + _AUC_BODY.format(keys="model_version, split") + """
)
SELECT model_version, split, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives, any_value(auc.auc) AS auc,
       25 * count(*) FILTER (WHERE label = 1 AND score >= 0.021e0) + 10 * count(*) FILTER (WHERE label = 0 AND score >= 0.021e0)
       + 500 * count(*) FILTER (WHERE label = 1 AND score < 0.021e0) AS cost,
       500 * count(*) FILTER (WHERE label = 1) AS cost_none
FROM scored JOIN auc USING (model_version, split) GROUP BY model_version, split"""

MONTHLY_FLAG_RATE_SQL = SCORED_SQL + """
, m AS (
  SELECT s.*, date_trunc('month', (lab.recorded_at AT TIME ZONE 'UTC'))::DATE AS month
  FROM scored s JOIN lab USING (reading_id)
)
SELECT model_version, month, count(*) AS rows, count(*) FILTER (WHERE score >= 0.021e0) AS flagged,
       count(*) FILTER (WHERE score >= 0.021e0) / count(*)::DOUBLE AS flag_share,
       count(*) FILTER (WHERE label = 1) AS positives,
       25 * count(*) FILTER (WHERE label = 1 AND score >= 0.021e0) + 10 * count(*) FILTER (WHERE label = 0 AND score >= 0.021e0)
       + 500 * count(*) FILTER (WHERE label = 1 AND score < 0.021e0) AS cost
FROM m GROUP BY model_version, month"""

BASELINE_COSTS_SQL = READINGS_SQL + """
SELECT split, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
       500 * count(*) FILTER (WHERE label = 1) AS cost_none,
       25 * count(*) FILTER (WHERE label = 1) + 10 * count(*) FILTER (WHERE label = 0) AS cost_all
FROM lab GROUP BY split"""

INSPECTIONS_BY_DEPOT_SQL = READINGS_SQL + """,
s AS (
  SELECT * FROM risk_scores WHERE model_version = 'gbt-2024b'
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY scored_at DESC, score_id DESC) = 1
),
f AS (
  SELECT r.reading_id, r.vehicle_id FROM s JOIN r USING (reading_id) WHERE s.score IS NOT NULL AND s.score >= 0.021e0
)
SELECT d.depot_id, d.depot_name, count(DISTINCT f.vehicle_id) AS flagged_vehicles, count(*) AS flagged_readings
FROM f LEFT JOIN vehicles v ON v.vehicle_id = f.vehicle_id LEFT JOIN depots d ON d.depot_id = v.depot_id
GROUP BY d.depot_id, d.depot_name"""


def scored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each deployed model's latest score of every labelled reading, with label and split."""
    return _scored(spark, folder)


def decision_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of each deployed model's decisions at the tuning cut ``score > 0.5``."""
    return E.decision_cost(_scored(spark, folder), VERSION, threshold=0.5, strict=True)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return E.confusion_matrix(_scored(spark, folder), VERSION, E.PUBLISHED_THRESHOLD)


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return E.accuracy(_scored(spark, folder), VERSION, E.PUBLISHED_THRESHOLD)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return E.classification_report(_scored(spark, folder), VERSION, E.PUBLISHED_THRESHOLD)


def apply_threshold(spark: SparkSession, folder: str, threshold: float = E.PUBLISHED_THRESHOLD) -> DataFrame:
    """Inspect-or-skip per score, at ``threshold`` (evaluation form) and at ``> 0.5`` (tuning form)."""
    s = _scored(spark, folder)
    return s.select("model_version", "reading_id", "label", "score",
                    E.predict("score", threshold).alias("prediction"),
                    E.predict("score", 0.5, strict=True).alias("prediction_strict"))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return E.roc_curve(_scored(spark, folder).select("model_version", "label", "score"), VERSION)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return E.roc_auc(_scored(spark, folder).select("model_version", "label", "score"), VERSION)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return E.approx_roc_auc(_scored(spark, folder).select("model_version", "label", "score"), VERSION)


def cost_curve(spark: SparkSession, folder: str) -> DataFrame:
    return E.cost_curve(_scored(spark, folder), VERSION_SPLIT)


def optimal_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest grid threshold per model version on the validation split."""
    valid = _scored(spark, folder).where(F.col("split") == "valid")
    best = E.cheapest_threshold(E.cost_curve(valid, VERSION), VERSION)
    return best.select("model_version", "grid_index", "threshold", "tp", "fp", "fn", "tn", "cost")


def evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Test-split quality of each model version at the threshold chosen on the validation split."""
    scored = _scored(spark, folder).persist()
    valid = scored.where(F.col("split") == "valid")
    best = E.cheapest_threshold(E.cost_curve(valid, VERSION), VERSION).select("model_version", "threshold")
    test = scored.where(F.col("split") == "test").join(best, VERSION, "inner")
    counts = E.outcome_counts(test, VERSION + ["threshold"], F.when(F.col("score") >= F.col("threshold"), 1).otherwise(0))
    auc = E.roc_auc(test.select("model_version", "label", "score"), VERSION).select("model_version", "auc")
    return counts.join(auc, VERSION, "inner").select(
        "model_version", "threshold", "tp", "fp", "fn", "tn",
        E.cost_expr(F.col("tp"), F.col("fp"), F.col("fn")).cast("long").alias("cost"),
        *E.summary_metrics(counts), "auc",
    )


def score_version_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per model version and split: volume, positives, AUC, cost at the published threshold, cost of inspecting nobody."""
    scored = _scored(spark, folder)
    counts = E.decision_cost(scored, VERSION_SPLIT, threshold=E.PUBLISHED_THRESHOLD, strict=False)
    auc = E.roc_auc(scored.select("model_version", "split", "label", "score"), VERSION_SPLIT)
    return counts.join(auc, VERSION_SPLIT, "inner").select(
        "model_version", "split", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"),
        "positives", "auc", "cost", (F.lit(500) * F.col("positives")).cast("long").alias("cost_none"),
    )


def monthly_flag_rate(spark: SparkSession, folder: str, threshold: float = E.PUBLISHED_THRESHOLD) -> DataFrame:
    """Per model version and UTC month of recording: scored rows, flagged rows, their share, positives and cost.

    A flag share or cost that moves while the positive share does not is a
    sign that a deployed model has drifted.
    """
    months = current_readings(spark, folder).select("reading_id", F.date_trunc("month", utc_date("recorded_at")).cast("date").alias("month"))
    scored = _scored(spark, folder).join(months, "reading_id", "inner")
    counts = E.outcome_counts(scored, ["model_version", "month"], E.predict("score", threshold))
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    flagged = F.col("tp") + F.col("fp")
    return counts.select(
        "model_version", "month", rows.alias("rows"), flagged.alias("flagged"),
        (flagged / rows).alias("flag_share"), (F.col("tp") + F.col("fn")).alias("positives"),
        E.cost_expr(F.col("tp"), F.col("fp"), F.col("fn")).cast("long").alias("cost"),
    )


def baseline_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per split of inspecting nobody and of inspecting every vehicle."""
    lab = labelled(current_readings(spark, folder))
    c = E.DEFAULT_COSTS
    agg = lab.groupBy("split").agg(F.count_if(F.col("label") == 1).alias("positives"),
                                   F.count_if(F.col("label") == 0).alias("negatives"))
    return agg.select(
        "split", "positives", "negatives",
        (F.lit(c.fn) * F.col("positives")).cast("long").alias("cost_none"),
        (F.lit(c.tp) * F.col("positives") + F.lit(c.fp) * F.col("negatives")).cast("long").alias("cost_all"),
    )


def inspections_by_depot(spark: SparkSession, folder: str, version: str = "gbt-2024b",
                         threshold: float = E.PUBLISHED_THRESHOLD) -> DataFrame:
    """Vehicles and readings one model version flags, per home depot; labels play no part."""
    scores = latest_scores(spark, folder).where(F.col("model_version") == version)
    readings = current_readings(spark, folder).select("reading_id", "vehicle_id")
    flagged = scores.where(F.col("score") >= threshold).join(readings, "reading_id", "inner")
    # Pre-aggregate per vehicle before the dimension joins: a test-rig truck
    # with a large share of readings becomes one row.
    per_vehicle = flagged.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n"))
    homed = with_home_depot(per_vehicle, spark, folder)
    return homed.groupBy("depot_id", "depot_name").agg(
        F.count_distinct("vehicle_id").alias("flagged_vehicles"), F.sum("n").cast("long").alias("flagged_readings")
    )
