"""Incremental maintenance of the cleaned readings table: batch upserts and a streaming ingest.

The table keeps the greatest ``ingested_at`` per reading (see
``truckwise.sources.merged``). A merge may be stopped at any point and
repeated: replaying a batch (a retried micro-batch after a failure, or the
same file twice) changes nothing, and late rows merge like any other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.functions.columns import utc_instant
from truckwise.plans.inputs import artifact_dir, table_path
from truckwise.session import work_dir
from truckwise.sources import merged
from truckwise.sources import readings as R
from truckwise.sources import store

VERSION = "ingested_at"


def read_bucketed(spark: SparkSession, target: str, schema=None, only=None) -> DataFrame:
    """The newest version of every reading in the table, or in its buckets ``only``."""
    return merged.read(spark, target, R.KEY, VERSION, schema, only)


def merge_readings(spark: SparkSession, target: str, rows: DataFrame, buckets: int = merged.BUCKETS) -> list[int]:
    """Clean raw snapshot rows and merge them into the cleaned readings table at ``target``."""
    return merged.merge(spark, target, R.clean(rows.select(*R.COLUMNS)), R.KEY, VERSION, buckets)


def upsert_readings(spark: SparkSession, folder: str, split_at=(2025, 7, 1), batches: int = 3) -> DataFrame:
    """Build the table from rows ingested before ``split_at``, then merge the later rows in several batches.

    The later rows are merged newest batch first, so the order of arrival
    cannot matter, and the last batch is merged twice, which must change
    nothing.
    """
    source = R.read_raw(spark, table_path(folder, "air_readings"))
    target = work_dir(spark, folder, "upsert", uuid.uuid4().hex)
    cut = utc_instant(*split_at)
    merge_readings(spark, target, source.where(F.col("ingested_at") < cut))
    later = source.where(F.col("ingested_at") >= cut).withColumn(
        "_part", F.pmod(F.xxhash64("reading_id", "ingested_at"), F.lit(batches)))
    for part in reversed(range(batches)):
        merge_readings(spark, target, later.where(F.col("_part") == part).drop("_part"))
    merge_readings(spark, target, later.where(F.col("_part") == 0).drop("_part"))
    return read_bucketed(spark, target, R.SCHEMA)


def stream_source(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Snapshot files as a stream with the declared schema; a single-file table is watched by name."""
    reader = spark.readStream.schema(R.SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if store.is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_ingest_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                      buckets: int = merged.BUCKETS, max_files: int | None = None, available_now: bool = True):
    """Start the ingest stream: clean each micro-batch and merge it into ``target``.

    Progress lives in ``checkpoint``; a restart resumes after the last
    committed micro-batch, and a micro-batch replayed after a failure merges
    to the same result.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_readings(spark, target, batch, buckets)

    writer = stream_source(spark, source, max_files).writeStream.foreachBatch(merge_batch).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every snapshot file into the cleaned readings table and return the table once caught up.

    Table and checkpoint belong to the files as they are now, so replaced files start a new table. For a folder
    that only gains files, ``run_ingest_stream`` continues one table.
    """
    base = artifact_dir(spark, folder, "stream_ingest")
    query = run_ingest_stream(spark, table_path(folder, "air_readings"), f"{base}/readings", f"{base}/checkpoint")
    query.awaitTermination()
    return read_bucketed(spark, f"{base}/readings", R.SCHEMA)
