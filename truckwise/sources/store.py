"""Small helpers over the cluster file system (HDFS, object stores or local disk).

Paths go through Hadoop's FileSystem API so that the same code works for
every scheme the cluster's Spark can read.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

COMPLETE = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished files in ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """A small new text file that appears whole or not at all."""
    folder, name = path.rsplit("/", 1)
    fs, part = _fs(spark, f"{folder}/_{name}-{uuid.uuid4().hex}")
    out = fs.create(part, False)
    out.write(bytearray(text.encode()))
    out.close()
    target = _fs(spark, path)[1]
    if fs.exists(target) or not fs.rename(part, target):
        raise FileExistsError(f"{path} was written by someone else")


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file as a whole."""
    return spark.read.text(path, wholetext=True).first()[0]


def write_marker(spark: SparkSession, path: str) -> None:
    """An empty marker file that says the folder beside it is complete."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme and authority, the same from any working folder."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short text that changes when a file under ``path`` is added, removed, resized or rewritten.

    Only names, sizes and times are read, in a distributed job.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = files.agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("size"),
                    F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("mark")).first()
    return hashlib.sha1(repr(tuple(row)).encode()).hexdigest()[:12]


def new_version(folder: str) -> str:
    """A fresh sub-folder; it counts only once ``publish`` has marked it."""
    return f"{folder}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, version: str) -> None:
    write_marker(spark, f"{version}/{COMPLETE}")


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest published version in ``folder``; one whose writing stopped half-way is passed over."""
    for name in reversed(list_dirs(spark, folder)):
        if exists(spark, f"{folder}/{name}/{COMPLETE}"):
            return f"{folder}/{name}"
    return None


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())
