"""A Parquet table of the newest row per key, kept current by merges that may stop at any point.

    <table>/data/<merge>/bucket=<n>/   rows written by one merge, never changed afterwards
    <table>/lists/<number>             which merges hold the rows of each bucket; the highest number counts

A merge writes only its own rows and then publishes a new list in one rename,
so a small batch costs what it holds, and a reader sees the table either
before the merge or after it. Merging a batch again after a failure gives the
same table. Readers pick the newest row where several merges hold a bucket;
a bucket held by more than ``PIECES`` merges is rewritten as one.

One writer at a time. Files that no list names any more stay: ``unlisted``
tells which folders their owner may delete once no older reader is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from truckwise.sources import store
from truckwise.sources.readings import latest_versions

BUCKET = "bucket"
BUCKETS = 64
PIECES = 8


def holders(spark: SparkSession, table: str) -> tuple[int, dict[int, list[str]]]:
    """The table's number of buckets (0 for a new table), and the merges that hold each bucket."""
    lists = store.list_files(spark, f"{table}/lists")
    if not lists:
        return 0, {}
    lines = [line.split() for line in store.read_text(spark, f"{table}/lists/{lists[-1]}").splitlines()]
    return int(lines[0][1]), {int(bucket): merges for bucket, *merges in lines[1:]}


def _publish(spark: SparkSession, table: str, buckets: int, held: dict[int, list[str]]) -> None:
    lists = store.list_files(spark, f"{table}/lists")
    number = int(lists[-1]) + 1 if lists else 0
    lines = [f"buckets {buckets}"] + [" ".join([str(b), *merges]) for b, merges in sorted(held.items())]
    store.write_text(spark, f"{table}/lists/{number:020d}", "\n".join(lines))


def _write(spark: SparkSession, table: str, rows: DataFrame, key: str, buckets: int) -> tuple[str, list[int]]:
    merge = uuid.uuid4().hex
    path = f"{table}/data/{merge}"
    placed = rows.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    # Adaptive execution joins small buckets and splits large ones into files of even size.
    placed.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)
    return merge, [int(name.split("=")[1]) for name in store.list_dirs(spark, path)]


def merge(spark: SparkSession, table: str, rows: DataFrame, key: str, version: str, buckets: int = BUCKETS) -> list[int]:
    """Add rows to the table, newest version per key, and return the buckets they fall in.

    ``buckets`` counts for a new table only.
    """
    known, held = holders(spark, table)
    buckets = known or buckets
    name, touched = _write(spark, table, latest_versions(rows, key, version), key, buckets)
    if touched:
        _publish(spark, table, buckets, held | {b: [*held.get(b, []), name] for b in touched})
        compact(spark, table, key, version)
    return touched


def compact(spark: SparkSession, table: str, key: str, version: str, pieces: int = PIECES) -> list[int]:
    """Rewrite the buckets that more than ``pieces`` merges hold, and return them."""
    buckets, held = holders(spark, table)
    crowded = [b for b, merges in held.items() if len(merges) > pieces]
    if crowded:
        name, _ = _write(spark, table, read(spark, table, key, version, only=crowded), key, buckets)
        _publish(spark, table, buckets, held | {b: [name] for b in crowded})
    return crowded


def read(spark: SparkSession, table: str, key: str, version: str, schema: T.StructType | str | None = None,
         only: Iterable[int] | None = None) -> DataFrame:
    """The table, or its buckets ``only``, with the newest row of every key.

    An empty table needs a ``schema``; otherwise it is read from the files.
    """
    _, held = holders(spark, table)
    wanted = held if only is None else {b: held[b] for b in only if b in held}
    single = [f"{table}/data/{m[0]}/{BUCKET}={b}" for b, m in wanted.items() if len(m) == 1]
    several = [f"{table}/data/{name}/{BUCKET}={b}" for b, m in wanted.items() if len(m) > 1 for name in m]
    reader = spark.read if schema is None else spark.read.schema(schema)
    parts = [reader.parquet(*single)] if single else []
    parts += [latest_versions(reader.parquet(*several), key, version)] if several else []
    if not parts:
        return spark.createDataFrame([], schema)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def unlisted(spark: SparkSession, table: str) -> list[str]:
    """Data folders that the current list doesn't name: replaced, being written, or left by a merge that stopped."""
    _, held = holders(spark, table)
    named = {name for merges in held.values() for name in merges}
    return [f"{table}/data/{name}" for name in store.list_dirs(spark, f"{table}/data") if name not in named]
