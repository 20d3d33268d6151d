"""Streaming inspection alerts: score snapshots as they arrive with the saved model.

Each micro-batch of current-batch snapshots is cleaned and merged into a
table of the latest version per reading.  The readings it touched
are scored (with the saved preparation plan, drop list and model) and merged
into a score table, each with an alert flag: a
correction that falls below the threshold withdraws its alert, one that
rises above it raises one.  The alert table therefore
always equals batch scoring of the latest versions, late rows included.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.operators import boosting as B
from truckwise.plans.inputs import artifact_dir, table_path
from truckwise.plans.modeling import SavedModel, saved_model
from truckwise.sources import merged
from truckwise.sources import readings as R
from truckwise.streaming.ingest import VERSION, merge_readings, read_bucketed, stream_source

ALERT_COLUMNS = ["reading_id", "vehicle_id", "recorded_at", "ingested_at", "score"]
SCORES = "reading_id bigint, vehicle_id bigint, recorded_at timestamp, ingested_at timestamp, score double, alert boolean"


def score_readings(saved: SavedModel, readings: DataFrame) -> DataFrame:
    rows = saved.prep.apply(readings, keep=("reading_id", "vehicle_id", "recorded_at", "ingested_at"))
    rows = VectorAssembler(inputCols=saved.prep.features, outputCol="features").transform(rows)
    return B.positive_score(saved.model, rows, ALERT_COLUMNS[:-1])


def alert_batch(spark: SparkSession, saved: SavedModel, batch: DataFrame, latest_table: str, alerts_table: str,
                buckets: int = merged.BUCKETS) -> None:
    current = batch.where(F.col("batch") == "current")
    buckets_touched = merge_readings(spark, latest_table, current, buckets)
    if not buckets_touched:
        return
    touched = current.select("reading_id").distinct()
    latest = read_bucketed(spark, latest_table, R.SCHEMA, buckets_touched).join(touched, "reading_id", "left_semi")
    scored = score_readings(saved, latest).withColumn("alert", F.col("score") >= F.lit(saved.threshold))
    # A reading's later version is scored later, so the newest version's score replaces the others.
    merged.merge(spark, alerts_table, scored, R.KEY, VERSION, buckets)


def run_alert_stream(spark: SparkSession, saved: SavedModel, source: str, base: str, buckets: int = merged.BUCKETS,
                     max_files: int | None = None, available_now: bool = True):
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        alert_batch(spark, saved, batch, f"{base}/latest", f"{base}/scores", buckets)

    writer = stream_source(spark, source, max_files).writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", f"{base}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, base: str) -> DataFrame:
    scores = read_bucketed(spark, f"{base}/scores", SCORES)
    return scores.where(F.col("alert")).select(*ALERT_COLUMNS)


def stream_inspection_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of the newest saved model for the snapshot files as they are now; either one changing starts anew."""
    saved = saved_model(spark, folder)
    base = f"{artifact_dir(spark, folder, 'stream_alerts')}/{saved.path.rstrip('/').rsplit('/', 1)[1]}"
    query = run_alert_stream(spark, saved, table_path(folder, "air_readings"), base)
    query.awaitTermination()
    return read_alerts(spark, base)
