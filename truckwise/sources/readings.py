"""The air-system sensor snapshot table: declared schema, reading and cleaning.

A snapshot may be sent more than once.  Exact re-sends share ``reading_id``
and ``ingested_at``; corrections carry a later ``ingested_at``.  The current
version of a reading is the row with the greatest ``ingested_at``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from truckwise.functions.columns import (
    PROFILER_MISSING_TOKENS,
    READER_MISSING_TOKENS,
    null_nan,
    null_tokens,
)

KEY = "reading_id"
LABEL = "class"
POSITIVE = "pos"

DOUBLE_FEATURES = (
    ["ka_000", "kb_000", "kc_000", "kd_000", "ke_000", "kf_000", "kg_000"]
    + [f"kh_{i:03d}" for i in range(10)]
    + ["kj_000", "kk_000", "kl_000", "km_000", "kn_000", "kq_000", "kr_000", "ks_000", "kw_000"]
)
TEXT_FEATURES = ["kt_000", "ku_000", "kx_000", "ky_000"]
FEATURES = DOUBLE_FEATURES + TEXT_FEATURES
PROFILED = [LABEL] + FEATURES
STRING_COLUMNS = [LABEL] + TEXT_FEATURES + ["diag_codes"]

SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("batch", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("class", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in DOUBLE_FEATURES]
    + [T.StructField(c, T.StringType()) for c in TEXT_FEATURES]
    + [T.StructField("diag_codes", T.StringType())]
)
COLUMNS = [f.name for f in SCHEMA.fields]


class SchemaMismatch(ValueError):
    """Raised when stored files do not carry the declared column names and types."""


def check_schema(actual: T.StructType, declared: T.StructType = SCHEMA) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        missing = [w for w in want if w not in got]
        extra = [g for g in got if g not in want]
        raise SchemaMismatch(f"schema differs from the declared one; missing {missing}, unexpected {extra}")


def read_raw(spark: SparkSession, path: str, declared: T.StructType = SCHEMA) -> DataFrame:
    """Read the files with the declared schema, failing when the schema of any file differs.

    Each file's own footer is compared: a merged schema would hide a file that lacks a column.
    """
    table = spark.read.schema(declared).parquet(path)
    files = [unquote(f) for f in table.inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        for schema in pool.map(lambda file: spark.read.parquet(file).schema, files):
            check_schema(schema, declared)
    return table


def clean(df: DataFrame, tokens=READER_MISSING_TOKENS, text_columns=None) -> DataFrame:
    """Missing tokens in text columns and NaN in double columns become null."""
    text_columns = set(STRING_COLUMNS if text_columns is None else text_columns)
    cols = []
    for f in df.schema.fields:
        if f.name in text_columns and isinstance(f.dataType, T.StringType):
            cols.append(null_tokens(f.name, tokens).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(null_nan(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def normalize_profiler_missing(df: DataFrame) -> DataFrame:
    """The profiler's narrower rule: only '', 'na' and 'NA' count as missing text."""
    return clean(df, PROFILER_MISSING_TOKENS, [LABEL] + TEXT_FEATURES)


def latest_versions(df: DataFrame, key: str = KEY, version: str = "ingested_at") -> DataFrame:
    """One row per key: the one with the greatest version.

    Rows equal in key and version are identical, so any of them will do.  A
    ``row_number`` filter lets Spark insert a partial group limit before the
    shuffle on the key; keys hold a handful of versions at most.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row, with reader tokens and NaN turned into nulls."""
    return clean(read_raw(spark, path))


def current_readings(spark: SparkSession, path: str) -> DataFrame:
    """Latest version of every reading, cleaned: the cleaned readings table."""
    return clean(latest_versions(read_raw(spark, path)))
