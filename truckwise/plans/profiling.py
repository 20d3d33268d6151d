"""Profiling jobs over the training readings (history batch, labelled rows).

Profiled columns are the label followed by the 30 sensor features, positions
1 to 31.  A column's kind (numeric, categorical, binary) is read from its
values on the same rows.  The ``*_SQL`` constants restate each result in
plain SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.functions.columns import NUMBER_PATTERN, READER_MISSING_TOKENS
from truckwise.operators import profile as P
from truckwise.plans.inputs import current_readings, training_rows
from truckwise.sources import readings as R

BATCH = ["batch"]


class Profile:
    """The long form, column statistics and category counts of one set of rows.

    The statistics (a row per column) and the category counts (a row per
    distinct category) are small and feed several report sections each, so
    they are cached: the rows are scanned and de-duplicated once for each,
    not once per section.
    """

    def __init__(self, rows: DataFrame, columns=tuple(R.PROFILED), groups=()):
        self.groups = list(groups)
        self.rows, self.columns = rows, list(columns)
        self.long = self.cells(self.columns)
        self.stats = P.column_stats(self.long, self.groups).persist()
        self._counts = None

    def cells(self, only) -> DataFrame:
        """The long form of some of the columns: a scan that needs few columns should not unpivot all of them."""
        return P.unpivot(self.rows, self.columns, self.groups, only=only or self.columns)

    @property
    def counts(self) -> DataFrame:
        if self._counts is None:
            texts = [c for c, kind in self.rows.select(*self.columns).dtypes if kind == "string"]
            self._counts = P.text_value_counts(self.cells(texts), self.stats, self.groups).persist()
        return self._counts

    def numeric_summary(self, exact: bool = True) -> DataFrame:
        return P.numeric_summary(self.long, self.stats, 10, self.groups, exact)


def training_profile(spark: SparkSession, folder: str) -> Profile:
    return Profile(training_rows(current_readings(spark, folder)))


def feature_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return P.feature_kinds(training_profile(spark, folder).stats)


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.missing_summary(training_profile(spark, folder).stats)


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    return P.dataset_overview(training_profile(spark, folder).stats)


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return training_profile(spark, folder).numeric_summary(exact=True)


def approx_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return training_profile(spark, folder).numeric_summary(exact=False)


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    p = training_profile(spark, folder)
    return P.histogram(p.long, P.top_numeric(p.stats, 6), 6)


def density_curve(spark: SparkSession, folder: str) -> DataFrame:
    p = training_profile(spark, folder)
    return P.density_curve(p.long, P.top_numeric(p.stats, 6), 6, 200)


def categorical_summary(spark: SparkSession, folder: str) -> DataFrame:
    p = training_profile(spark, folder)
    return P.categorical_summary(p.stats, p.counts, 10)


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    p = training_profile(spark, folder)
    return P.approx_distinct(p.long, p.stats, 10)


def cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    p = training_profile(spark, folder)
    return P.cardinality_profile(p.stats, p.counts, 3)


def most_complete_features(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    p = training_profile(spark, folder)
    return P.most_complete(p.stats, P.NUMERIC, n).select(
        "feature", F.col("position").cast("int").alias("position"), "non_missing", "rank")


def top_missing(spark: SparkSession, folder: str) -> DataFrame:
    return P.top_missing(training_profile(spark, folder).stats, 5)


def top_skewed(spark: SparkSession, folder: str) -> DataFrame:
    return P.top_skewed(training_profile(spark, folder).stats, 3)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    p = training_profile(spark, folder)
    return P.top_categories(p.stats, p.counts, 5)


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    p = training_profile(spark, folder)
    return P.profile_report(p.stats, p.counts)


def profile_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The concise report per batch, each batch with its own kinds and statistics."""
    rows = current_readings(spark, folder).where(F.col(R.LABEL).isNotNull())
    p = Profile(rows, groups=BATCH)
    return P.profile_report(p.stats, p.counts, BATCH)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled readings per batch and raw label text, with their share of the batch."""
    lab = current_readings(spark, folder).where(F.col(R.LABEL).isNotNull())
    per = lab.groupBy("batch", R.LABEL).agg(F.count(F.lit(1)).alias("rows"))
    totals = lab.groupBy("batch").agg(F.count(F.lit(1)).alias("_total"))
    return per.join(totals, "batch", "inner").select(
        "batch", R.LABEL, F.when(F.col(R.LABEL) == R.POSITIVE, 1).otherwise(0).alias("label"), "rows",
        (F.col("rows") / F.col("_total")).alias("share"))


def missing_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Missing share of every feature in the history and the current batch, and their difference."""
    lab = current_readings(spark, folder).where(F.col(R.LABEL).isNotNull())
    stats = P.column_stats(P.unpivot(lab, R.FEATURES, BATCH), BATCH)
    pct = F.lit(100.0) * F.col("missing") / F.col("rows")
    wide = stats.groupBy("feature", "position").agg(
        F.max(F.when(F.col("batch") == "history", pct)).alias("history_pct"),
        F.max(F.when(F.col("batch") == "current", pct)).alias("current_pct"),
    )
    return wide.select("feature", F.col("position").cast("int").alias("position"), "history_pct", "current_pct",
                       (F.col("current_pct") - F.col("history_pct")).alias("diff"))


# ---------------------------------------------------------------------------
# The same results in plain SQL, run on DuckDB by the tests.

def sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def sql_parse(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '{NUMBER_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END"


def clean_select() -> str:
    cols = []
    for c in R.COLUMNS:
        if c in R.STRING_COLUMNS:
            cols.append(f"CASE WHEN {c} IN ({sql_list(READER_MISSING_TOKENS)}) THEN NULL ELSE {c} END AS {c}")
        elif c in R.DOUBLE_FEATURES:
            cols.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return ",\n    ".join(cols)


def long_sql(source: str, columns, extra: str = "") -> str:
    parts = []
    for i, c in enumerate(columns, start=1):
        if c in R.STRING_COLUMNS:
            parts.append(f"SELECT reading_id{extra}, '{c}' AS feature, {i} AS position, true AS is_text, "
                         f"{sql_parse(c)} AS num, {c} AS text FROM {source}")
        else:
            parts.append(f"SELECT reading_id{extra}, '{c}' AS feature, {i} AS position, false AS is_text, "
                         f"{c} AS num, NULL::VARCHAR AS text FROM {source}")
    return "\n  UNION ALL ".join(parts)


CLEAN_SQL = f"""
WITH latest AS (
  SELECT * FROM air_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1
),
c AS (
  SELECT
    {clean_select()}
  FROM latest
)"""

TRAIN_SQL = CLEAN_SQL + """,
t AS (SELECT * FROM c WHERE batch = 'history' AND class IS NOT NULL)"""

STATS_SQL = TRAIN_SQL + f""",
long AS (
  {long_sql("t", R.PROFILED)}
),
stats0 AS (
  SELECT feature, position, is_text, count(*) AS rows,
         count(*) FILTER (WHERE num IS NOT NULL OR text IS NOT NULL) AS non_missing,
         count(num) AS n, count(*) FILTER (WHERE num IS NOT NULL AND num NOT IN (0, 1)) AS non01,
         avg(num) AS mean, stddev_samp(num) AS std, var_samp(num) AS variance, min(num) AS min, max(num) AS max,
         skewness(num) AS g
  FROM long GROUP BY ALL
),
stats AS (
  SELECT *, rows - non_missing AS missing,
         CASE WHEN is_text AND n < non_missing THEN 'categorical' WHEN non01 = 0 THEN 'binary' ELSE 'numeric' END AS kind,
         CASE WHEN n < 3 THEN NULL WHEN min = max THEN 0.0e0 ELSE g END AS skew
  FROM stats0
),
cnt AS (
  SELECT l.feature, l.position, l.text AS value, count(*) AS count
  FROM long l JOIN stats s USING (feature) WHERE s.kind = 'categorical' AND l.text IS NOT NULL GROUP BY ALL
)"""

FEATURE_KINDS_SQL = STATS_SQL + "\nSELECT feature, position, kind, non_missing FROM stats"

MISSING_SUMMARY_SQL = STATS_SQL + """
SELECT feature, position, missing, 100.0e0 * missing / rows AS missing_pct,
       row_number() OVER (ORDER BY missing DESC, position)::INT AS rank FROM stats"""

DATASET_OVERVIEW_SQL = STATS_SQL + """
SELECT max(rows) AS rows, count(*)::INT AS columns, count(*) FILTER (WHERE kind = 'numeric')::INT AS numeric,
       count(*) FILTER (WHERE kind = 'categorical')::INT AS categorical, count(*) FILTER (WHERE kind = 'binary')::INT AS binary,
       sum(missing)::BIGINT AS missing_cells, 100.0e0 * sum(missing) / (max(rows) * count(*)) AS missing_pct
FROM stats"""

MOST_COMPLETE_FEATURES_SQL = STATS_SQL + """
SELECT feature, position, non_missing, rank FROM (
  SELECT *, row_number() OVER (ORDER BY non_missing DESC, position)::INT AS rank FROM stats WHERE kind = 'numeric')
WHERE rank <= 20"""

_NUMERIC_TOP_SQL = STATS_SQL + """,
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY non_missing DESC, position)::INT AS rank
                 FROM stats WHERE kind = 'numeric') WHERE rank <= 10
),
summary AS (
  SELECT top.feature, top.rank, top.n AS count, top.mean, top.std, top.min,
         q.q25, q.q50, q.q75, top.max, top.skew, 100.0e0 * top.missing / top.rows AS missing_pct
  FROM top LEFT JOIN (
    SELECT feature, quantile_cont(num, 0.25) AS q25, quantile_cont(num, 0.5) AS q50, quantile_cont(num, 0.75) AS q75
    FROM long WHERE num IS NOT NULL GROUP BY feature) q USING (feature)
)"""

NUMERIC_SUMMARY_SQL = _NUMERIC_TOP_SQL + "\nSELECT * FROM summary"

HISTOGRAM_SQL = _NUMERIC_TOP_SQL + """,
spec AS (
  SELECT feature, count AS n, min, max,
         CASE WHEN min = max THEN 1 ELSE (ceil(log2(count::DOUBLE)) + 1)::INT END AS k
  FROM summary WHERE rank <= 6 AND count > 0
),
spec2 AS (SELECT *, (max - min) / k AS w FROM spec),
binned AS (
  SELECT s.feature, least(s.k - 1, coalesce(CASE WHEN s.w = 0 THEN 0 ELSE floor((l.num - s.min) / s.w) END, 0))::INT AS bin
  FROM long l JOIN spec2 s USING (feature) WHERE l.num IS NOT NULL
),
counts AS (SELECT feature, bin, count(*) AS count FROM binned GROUP BY ALL),
dense AS (SELECT s.*, b.bin::INT AS bin FROM spec2 s, LATERAL (SELECT unnest(range(s.k)) AS bin) b)
SELECT d.feature, d.bin, d.min + d.bin * d.w AS lo,
       CASE WHEN d.bin = d.k - 1 THEN d.max ELSE d.min + (d.bin + 1) * d.w END AS hi,
       coalesce(c.count, 0) AS count
FROM dense d LEFT JOIN counts c USING (feature, bin)"""

DENSITY_CURVE_SQL = _NUMERIC_TOP_SQL + """,
spec AS (
  SELECT feature, count AS n, min, max, std AS s, std * pow(count::DOUBLE, -0.2e0) AS h
  FROM summary WHERE rank <= 6 AND count >= 2 AND std > 0
),
spec2 AS (SELECT *, min - 3 * h AS lo, max + 3 * h AS hi FROM spec),
vals AS (SELECT feature, num, count(*) AS c FROM long WHERE num IS NOT NULL GROUP BY ALL),
grid AS (SELECT s.*, p.point::INT AS point, s.lo + p.point * (s.hi - s.lo) / 199 AS x
         FROM spec2 s, range(200) p(point))
SELECT g.feature, g.point, g.x,
       sum(v.c * exp(-pow((g.x - v.num) / g.h, 2) / 2) / (g.n * g.h * sqrt(2 * pi()))) AS density
FROM grid g JOIN vals v USING (feature) GROUP BY g.feature, g.point, g.x"""

CATEGORICAL_SUMMARY_SQL = STATS_SQL + """
SELECT s.feature, s.rank, s.non_missing, coalesce(d.distinct, 0) AS distinct, 100.0e0 * s.missing / s.rows AS missing_pct
FROM (SELECT *, row_number() OVER (ORDER BY non_missing DESC, position)::INT AS rank FROM stats WHERE kind = 'categorical') s
LEFT JOIN (SELECT feature, count(*) AS distinct FROM cnt GROUP BY feature) d USING (feature)
WHERE s.rank <= 10"""

CARDINALITY_PROFILE_SQL = STATS_SQL + """,
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY position) AS o FROM stats WHERE kind = 'categorical') WHERE o <= 3),
d AS (SELECT feature, count(*) AS distinct FROM cnt GROUP BY feature),
tv AS (SELECT feature, value AS top_value, count AS top FROM cnt
       QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count DESC, value) = 1)
SELECT f.feature, f.position::INT AS position, coalesce(d.distinct, 0) AS distinct,
       CASE WHEN coalesce(d.distinct, 0) > 100 THEN 'high' WHEN coalesce(d.distinct, 0) > 10 THEN 'medium' ELSE 'low' END AS band,
       tv.top_value, tv.top / f.non_missing::DOUBLE AS top_share, coalesce(tv.top / f.non_missing::DOUBLE > 0.5, false) AS dominant
FROM firsts f LEFT JOIN d USING (feature) LEFT JOIN tv USING (feature)"""

TOP_MISSING_SQL = STATS_SQL + """
SELECT feature, rank, missing, missing_pct FROM (
  SELECT feature, row_number() OVER (ORDER BY missing DESC, position)::INT AS rank, missing,
         100.0e0 * missing / rows AS missing_pct FROM stats WHERE missing > 0)
WHERE rank <= 5"""

TOP_SKEWED_SQL = STATS_SQL + """
SELECT feature, rank, skew, CASE WHEN skew > 0 THEN 'right' WHEN skew < 0 THEN 'left' ELSE 'none' END AS direction FROM (
  SELECT *, row_number() OVER (ORDER BY abs(skew) DESC, position)::INT AS rank
  FROM stats WHERE kind = 'numeric' AND skew IS NOT NULL)
WHERE rank <= 3"""

TOP_CATEGORIES_SQL = STATS_SQL + """
SELECT feature, rank, value, count, count / rows::DOUBLE AS share FROM (
  SELECT c.*, s.rows, row_number() OVER (PARTITION BY c.feature ORDER BY c.count DESC, c.value)::INT AS rank
  FROM cnt c JOIN stats s USING (feature))
WHERE rank <= 5"""

CLASS_BALANCE_SQL = CLEAN_SQL + """
SELECT batch, class, CASE WHEN class = 'pos' THEN 1 ELSE 0 END AS label, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY batch) AS share
FROM c WHERE class IS NOT NULL GROUP BY batch, class"""

MISSING_BY_BATCH_SQL = CLEAN_SQL + f""",
lab AS (SELECT * FROM c WHERE class IS NOT NULL),
long AS (
  {long_sql("lab", R.FEATURES, ", batch")}
),
s AS (
  SELECT feature, position, batch,
         100.0e0 * count(*) FILTER (WHERE num IS NULL AND text IS NULL) / count(*) AS pct
  FROM long GROUP BY ALL
)
SELECT feature, (position)::INT AS position,
       max(pct) FILTER (WHERE batch = 'history') AS history_pct, max(pct) FILTER (WHERE batch = 'current') AS current_pct,
       max(pct) FILTER (WHERE batch = 'current') - max(pct) FILTER (WHERE batch = 'history') AS diff
FROM s GROUP BY feature, position"""
