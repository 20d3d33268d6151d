"""What the text operators share: the notion of a word, table reading and lineage cuts."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import truckwise

from truckwise.session import ensure_checkpoint_dir

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
# Rows of a few short columns that are still broadcast.
BROADCAST_ROWS = 500_000
PIECE_BYTES = 8_000_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage: what follows neither recomputes ``df`` nor depends on
    the executors that made it.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/truckwise/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """``df`` (a stored table of a few short columns) to be broadcast if it has few rows, else as it is."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give this package to the session's Python workers, once per application.

    Workers then import its modules, so what a module keeps (compiled patterns,
    caches) lives as long as the worker.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        folder = os.path.dirname(os.path.abspath(truckwise.__file__))
        base = os.path.join(tempfile.mkdtemp(prefix="truckwise-"), "truckwise-package")
        context.addPyFile(shutil.make_archive(base, "zip", os.path.dirname(folder), os.path.basename(folder)))
        _shipped.add(context.applicationId)


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PIECE_BYTES``: Arrow counts rows, whatever the length of their texts."""
    for batch in batches:
        rows = max(1, batch.num_rows * PIECE_BYTES // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` over ``pieces`` of the rows, with this package available to the workers."""
    ship_package(df.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers serve one task after another: give back what the last one left unused.
        pa.default_memory_pool().release_unused()
        yield from run(pieces(batches))

    return df.mapInArrow(task, schema)
