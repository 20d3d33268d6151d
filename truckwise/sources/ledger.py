"""The repair ledger as the workshop system exports it: CSV files with a header and free-text notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from truckwise.sources.csv import read_typed_csv

SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("depot_id", T.LongType()),
    T.StructField("service_at", T.TimestampType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("system", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("memo", T.StringType()),
])


def import_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Every posting in the files under ``path``, repeats included.

    Notes keep their quotes, separators and line breaks. Text that spells a missing value is null.
    """
    return read_typed_csv(spark, path, SCHEMA)
