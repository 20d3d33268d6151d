"""Feature preparation jobs: imputation plans, correlation, pruning and principal components.

Everything is fitted on the training readings (history batch, labelled).
Statistics are Spark aggregates; only per-column results (plans, the chosen
column list, the pair list, a p x p covariance) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.functions.columns import as_number
from truckwise.operators import correlation as C
from truckwise.operators import impute as I
from truckwise.operators import profile as P
from truckwise.operators import projection as X
from truckwise.operators import prune as PR
from truckwise.operators.ordered import SAMPLE_ROWS
from truckwise.plans.inputs import current_readings, label_expr, labelled, training_rows
from truckwise.plans.profiling import STATS_SQL, Profile, long_sql
from truckwise.sources import readings as R


class Features:
    """Rows of any table with the profile of the named columns, and the per-column facts the jobs share.

    ``key`` is unique in ``rows``; missing cells are null.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str], key: str):
        # Several small facts (kinds, plans, pairs) are read from the same
        # rows; keep them and their per-column statistics cached.
        self.rows = rows.persist()
        self.key = key
        self.profile = Profile(self.rows, columns)
        self._stats_rows = None

    def column_facts(self) -> list:
        """Per profiled column: name, position, kind, counts and moments (31 rows)."""
        if self._stats_rows is None:
            self._stats_rows = self.profile.stats.select(
                "feature", "position", "kind", "missing", "non_missing", "variance").collect()
        return self._stats_rows

    def kind_of(self) -> dict[str, str]:
        return {r["feature"]: r["kind"] for r in self.column_facts()}

    def numeric_columns(self) -> list[str]:
        facts = sorted(self.column_facts(), key=lambda r: r["position"])
        return [r["feature"] for r in facts if r["kind"] == P.NUMERIC]

    def most_complete(self, n: int | None = 20) -> list[str]:
        facts = [r for r in self.column_facts() if r["kind"] == P.NUMERIC]
        facts.sort(key=lambda r: (-r["non_missing"], r["position"]))
        chosen = facts if n is None else facts[:n]
        return [r["feature"] for r in chosen]

    def positions(self) -> dict[str, int]:
        return {r["feature"]: int(r["position"]) for r in self.column_facts()}

    def sampled_cells(self, columns: Sequence[str]) -> DataFrame | None:
        """The long form of enough rows to find where medians lie; none for a table that is hardly larger."""
        rows = max((r["missing"] + r["non_missing"] for r in self.column_facts()), default=0)
        if rows < 2 * SAMPLE_ROWS:
            return None
        return P.unpivot(self.rows.sample(SAMPLE_ROWS / rows, seed=1), self.profile.columns, only=columns or None)


class TrainingFeatures(Features):
    """The sensor features of the training readings."""

    def __init__(self, spark: SparkSession, folder: str):
        self.readings = current_readings(spark, folder)
        # Kept rows are whole rows: leave out what no feature job reads.
        super().__init__(training_rows(self.readings).select(R.KEY, *R.PROFILED), R.PROFILED, R.KEY)


def numeric_plan(tf: Features, exact: bool = True) -> DataFrame:
    # Reading the kinds first fills the cached statistics, which the plan would otherwise work out twice at once.
    cols = tf.numeric_columns()
    return I.numeric_plan(tf.profile.cells(cols), tf.profile.stats, exact, tf.sampled_cells(cols))


def categorical_plan(tf: Features) -> DataFrame:
    return I.categorical_plan(tf.profile.stats, tf.profile.counts)


def impute_numeric_plan(spark: SparkSession, folder: str) -> DataFrame:
    return numeric_plan(TrainingFeatures(spark, folder)).select("feature", "method", "value", "skew", "had_gaps")


def approx_impute_plan(spark: SparkSession, folder: str) -> DataFrame:
    return numeric_plan(TrainingFeatures(spark, folder), exact=False).select("feature", "method", "value", "skew", "had_gaps")


def impute_categorical_plan(spark: SparkSession, folder: str) -> DataFrame:
    return categorical_plan(TrainingFeatures(spark, folder)).select(
        "feature", "method", "value", "top_value", "top_share", "had_gaps")


def impute_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled readings of every split filled with the plans fitted on train, in long form."""
    tf = TrainingFeatures(spark, folder)
    num = I.fill_values(numeric_plan(tf))
    cat = I.fill_values(categorical_plan(tf))
    lab = labelled(tf.readings)
    return filled_cells(lab, ["reading_id", "split"], num, cat)


def filled_cells(rows: DataFrame, keep: Sequence[str], num: dict[str, float], cat: dict[str, str]) -> DataFrame:
    """One row per row and planned column, its gaps filled: numbers in ``value_num``, text in ``value_text``."""
    filled = I.apply_fill(rows.select(*keep, *num, *cat), num, cat)
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value_num"),
                      F.lit(None).cast("string").alias("value_text")) for c in num]
    cells += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("value_num"),
                       F.col(c).alias("value_text")) for c in cat]
    if not cells:
        return filled.limit(0).select(*keep, F.lit("").alias("feature"), F.lit(0.0).alias("value_num"),
                                      F.lit("").alias("value_text"))
    return filled.select(*keep, F.explode(F.array(*cells)).alias("_c")).select(*keep, "_c.*")


def median_filled(tf: TrainingFeatures) -> tuple[DataFrame, list[str]]:
    """Training rows with every numeric column parsed and its gaps filled by the exact median (wide form)."""
    cols = tf.numeric_columns()
    found = I.medians(tf.profile.cells(cols), tf.profile.stats, sample=tf.sampled_cells(cols))
    med = {r["feature"]: r["median"] for r in found.collect()}
    rows = tf.rows.select("reading_id", label_expr().alias("label"), *cols)
    return I.apply_fill(rows, med, {}), cols


def _long(df: DataFrame, cols: list[str], value: str) -> DataFrame:
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias(value)) for c in cols]
    return df.select("reading_id", F.explode(F.array(*cells)).alias("_c")).select("reading_id", "_c.*")


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    filled, cols = median_filled(TrainingFeatures(spark, folder))
    return _long(filled, cols, "value")


def standardized(tf: TrainingFeatures) -> tuple[DataFrame, list[str]]:
    filled, cols = median_filled(tf)
    return X.standardize(filled, cols), cols


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    z, cols = standardized(TrainingFeatures(spark, folder))
    return _long(z, cols, "z")


def pca_project(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    z, cols = standardized(TrainingFeatures(spark, folder))
    if len(cols) < 2:
        return spark.createDataFrame([], "reading_id bigint, label int, pc1 double, pc2 double")
    z = z.persist()
    comps, _ = X.principal_components(z, cols, k)
    return X.project(z, cols, comps, ["reading_id", "label"])


def pca_explained_variance(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    z, cols = standardized(TrainingFeatures(spark, folder))
    if len(cols) < 2:
        return spark.createDataFrame([], "component int, ratio double, cumulative double")
    _, ratios = X.principal_components(z, cols, min(k, len(cols)))
    rows, total = [], 0.0
    for j, r in enumerate(ratios, start=1):
        total += float(r)
        rows.append((j, float(r), total))
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def correlations(tf: Features, method: str = "spearman", n: int | None = 20) -> DataFrame:
    """Every pair of the n most complete numeric columns, feature_a before feature_b in table position."""
    pos = tf.positions()
    cols = sorted(tf.most_complete(n), key=pos.__getitem__)
    if method != "spearman":
        return C.pearson(tf.rows, cols)
    return C.spearman(tf.rows, cols, tf.key)


def corr_pearson(spark: SparkSession, folder: str) -> DataFrame:
    return correlations(TrainingFeatures(spark, folder), "pearson")


def corr_spearman(spark: SparkSession, folder: str) -> DataFrame:
    return correlations(TrainingFeatures(spark, folder), "spearman")


def strong_pairs(tf: Features, threshold: float = 0.7, n: int | None = 20) -> DataFrame:
    return C.strong_pairs(correlations(tf, "spearman", n), tf.positions(), threshold)


def high_corr_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return strong_pairs(TrainingFeatures(spark, folder))


def top_pair_points(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Joint values of the k strongest pairs on every training row holding both."""
    tf = TrainingFeatures(spark, folder)
    top = strong_pairs(tf).where(F.col("rank") <= k).orderBy("rank").collect()
    if not top:
        return spark.createDataFrame([], "pair_rank int, reading_id bigint, feature_a string, feature_b string, x double, y double")
    rows = tf.rows
    cells = [F.struct(F.lit(int(p["rank"])).alias("pair_rank"), F.lit(p["feature_a"]).alias("feature_a"),
                      F.lit(p["feature_b"]).alias("feature_b"),
                      as_number(rows, p["feature_a"]).alias("x"), as_number(rows, p["feature_b"]).alias("y"))
             for p in top]
    out = rows.select("reading_id", F.explode(F.array(*cells)).alias("_p")).select("_p.pair_rank", "reading_id", "_p.feature_a",
                                                                                  "_p.feature_b", "_p.x", "_p.y")
    return out.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def drop_list(tf: Features, strategy: str = PR.HIGHER_VARIANCE, threshold: float = 0.7,
              n: int | None = 20) -> list[tuple[str, str, float]]:
    """Greedy drop decisions over the strong pairs; the strategy is checked before any work."""
    if strategy not in PR.STRATEGIES:
        raise ValueError(f"unknown keep strategy {strategy!r}")
    pairs = [(r["feature_a"], r["feature_b"], r["r"]) for r in strong_pairs(tf, threshold, n).orderBy("rank").collect()]
    facts = tf.column_facts()
    variance = {r["feature"]: r["variance"] for r in facts}
    missing = {r["feature"]: r["missing"] for r in facts}
    return PR.choose_drops(pairs, strategy, variance, missing)


def prune_higher_variance(spark: SparkSession, folder: str) -> DataFrame:
    return PR.drops_frame(spark, drop_list(TrainingFeatures(spark, folder), PR.HIGHER_VARIANCE))


def prune_first(spark: SparkSession, folder: str) -> DataFrame:
    return PR.drops_frame(spark, drop_list(TrainingFeatures(spark, folder), PR.FIRST))


def prune_lower_missing(spark: SparkSession, folder: str) -> DataFrame:
    return PR.drops_frame(spark, drop_list(TrainingFeatures(spark, folder), PR.LOWER_MISSING))


# ---------------------------------------------------------------------------
# The same results in plain SQL, run on DuckDB by the tests.

_MEDIAN_SQL = STATS_SQL + """,
med AS (SELECT feature, median(num) AS med FROM long WHERE num IS NOT NULL GROUP BY feature)"""

IMPUTE_NUMERIC_PLAN_SQL = _MEDIAN_SQL + """
SELECT s.feature, CASE WHEN abs(s.skew) < 0.5 THEN 'mean' ELSE 'median' END AS method,
       CASE WHEN abs(s.skew) < 0.5 THEN s.mean ELSE m.med END AS value, s.skew, s.missing > 0 AS had_gaps
FROM stats s LEFT JOIN med m USING (feature) WHERE s.kind = 'numeric'"""

IMPUTE_CATEGORICAL_PLAN_SQL = STATS_SQL + """,
tv AS (SELECT feature, value AS top_value, count AS top FROM cnt
       QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count DESC, value) = 1)
SELECT s.feature,
       CASE WHEN tv.top / s.non_missing::DOUBLE > 0.5 THEN 'mode' ELSE 'special category' END AS method,
       CASE WHEN tv.top / s.non_missing::DOUBLE > 0.5 THEN tv.top_value ELSE 'Missing' END AS value,
       tv.top_value, tv.top / nullif(s.non_missing, 0)::DOUBLE AS top_share, s.missing > 0 AS had_gaps
FROM stats s LEFT JOIN tv USING (feature) WHERE s.kind = 'categorical' AND s.feature <> 'class'"""

IMPUTE_MEDIAN_SQL = _MEDIAN_SQL + """
SELECT l.reading_id, l.feature, coalesce(l.num, m.med) AS value
FROM long l JOIN stats s USING (feature) JOIN med m USING (feature) WHERE s.kind = 'numeric'"""

STANDARDIZE_SQL = IMPUTE_MEDIAN_SQL.replace("\nSELECT l.reading_id", ",\nfilled AS (SELECT l.reading_id", 1) + """),
mom AS (SELECT feature, avg(value) AS m, stddev_pop(value) AS sd FROM filled GROUP BY feature)
SELECT f.reading_id, f.feature, CASE WHEN mom.sd > 0 THEN (f.value - mom.m) / mom.sd ELSE 0.0e0 END AS z
FROM filled f JOIN mom USING (feature)"""

_PAIRS_SQL = STATS_SQL + """,
chosen AS (
  SELECT feature, position FROM (
    SELECT *, row_number() OVER (ORDER BY non_missing DESC, position) AS rank FROM stats WHERE kind = 'numeric')
  WHERE rank <= 20
),
allpairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, a.position AS pa, b.position AS pb
  FROM chosen a JOIN chosen b ON a.position < b.position
),
prs AS (
  SELECT p.feature_a, p.feature_b, p.pa, p.pb, la.reading_id, la.num AS x, lb.num AS y
  FROM allpairs p JOIN long la ON la.feature = p.feature_a JOIN long lb ON lb.feature = p.feature_b AND lb.reading_id = la.reading_id
  WHERE la.num IS NOT NULL AND lb.num IS NOT NULL
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY feature_a, feature_b ORDER BY x)
              + (count(*) OVER (PARTITION BY feature_a, feature_b, x) - 1) / 2.0e0 AS rx,
            rank() OVER (PARTITION BY feature_a, feature_b ORDER BY y)
              + (count(*) OVER (PARTITION BY feature_a, feature_b, y) - 1) / 2.0e0 AS ry
  FROM prs
),
sp AS (
  SELECT p.feature_a, p.feature_b, p.pa, p.pb, count(r.rx) AS n,
         CASE WHEN count(r.rx) >= 2 AND var_pop(r.rx) > 0 AND var_pop(r.ry) > 0 THEN corr(r.rx, r.ry) END AS r
  FROM allpairs p LEFT JOIN ranked r USING (feature_a, feature_b) GROUP BY ALL
),
strong AS (
  SELECT feature_a, feature_b, r, pa, pb, row_number() OVER (ORDER BY abs(r) DESC, pa, pb)::INT AS rank
  FROM sp WHERE r IS NOT NULL AND abs(r) >= 0.7
)"""

CORR_PEARSON_SQL = _PAIRS_SQL + """
SELECT p.feature_a, p.feature_b, count(x.x) AS n,
       CASE WHEN count(x.x) >= 2 AND stddev_samp(x.x) > 0 AND stddev_samp(x.y) > 0
            THEN covar_samp(x.x, x.y) / (stddev_samp(x.x) * stddev_samp(x.y)) END AS r
FROM allpairs p LEFT JOIN prs x USING (feature_a, feature_b) GROUP BY p.feature_a, p.feature_b"""

CORR_SPEARMAN_SQL = _PAIRS_SQL + "\nSELECT feature_a, feature_b, n, r FROM sp"

HIGH_CORR_PAIRS_SQL = _PAIRS_SQL + "\nSELECT feature_a, feature_b, r, rank FROM strong"

TOP_PAIR_POINTS_SQL = _PAIRS_SQL + """
SELECT s.rank AS pair_rank, p.reading_id, s.feature_a, s.feature_b, p.x, p.y
FROM strong s JOIN prs p USING (feature_a, feature_b) WHERE s.rank <= 5"""

IMPUTE_APPLY_SQL = _MEDIAN_SQL + """,
nplan AS (
  SELECT s.feature, CASE WHEN abs(s.skew) < 0.5 THEN s.mean ELSE m.med END AS value
  FROM stats s LEFT JOIN med m USING (feature) WHERE s.kind = 'numeric'
),
tv AS (SELECT feature, value AS top_value, count AS top FROM cnt
       QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count DESC, value) = 1),
cplan AS (
  SELECT s.feature, CASE WHEN tv.top / s.non_missing::DOUBLE > 0.5 THEN tv.top_value ELSE 'Missing' END AS value
  FROM stats s LEFT JOIN tv USING (feature) WHERE s.kind = 'categorical' AND s.feature <> 'class'
),
lab AS (
  SELECT *, CASE WHEN batch = 'history' THEN 'train'
                 WHEN batch = 'current' AND recorded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'valid'
                 WHEN batch = 'current' THEN 'test' END AS split
  FROM c WHERE class IS NOT NULL
),
lab_long AS (
  """ + long_sql("lab", R.PROFILED, ", split") + """
)
SELECT l.reading_id, l.split, l.feature, coalesce(l.num, n.value) AS value_num, NULL::VARCHAR AS value_text
FROM lab_long l JOIN nplan n USING (feature)
UNION ALL
SELECT l.reading_id, l.split, l.feature, NULL::DOUBLE, coalesce(l.text, p.value)
FROM lab_long l JOIN cplan p USING (feature)"""
