"""Upserts and streams end in the same table as one batch ingest, whatever the batching or restarts."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

import compare as C
from truckwise.plans import readings_jobs
from truckwise.plans.inputs import current_readings, table_path
from truckwise.sources import readings as R
from truckwise.streaming import ingest as S


def _arrival_files(spark, folder: str, parts: int) -> list[str]:
    """The snapshot table rewritten as ``parts`` files in ingestion order (oldest first)."""
    out = tempfile.mkdtemp(prefix="arrivals-")
    raw = spark.read.parquet(table_path(folder, "air_readings"))
    raw.repartitionByRange(parts, "ingested_at").sortWithinPartitions("ingested_at").write.mode(
        "overwrite").parquet(out)
    files = sorted(glob.glob(os.path.join(out, "part-*.parquet")))
    assert len(files) > 1
    return files


def test_upsert_equals_batch_ingest(spark, tiny):
    got = S.upsert_readings(spark, tiny)
    C.assert_same(got, C.duck(tiny), readings_jobs.INGEST_READINGS_SQL)
    assert got.groupBy("reading_id").count().where("count > 1").count() == 0


def test_stream_with_restart_equals_batch_ingest(spark, tiny):
    files = _arrival_files(spark, tiny, 5)
    source = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    target, ckpt = f"{work}/readings", f"{work}/checkpoint"
    # First run sees the first files only, then stops; the restart picks up the rest.
    for f in files[:2]:
        shutil.copy(f, source)
    S.run_ingest_stream(spark, source, target, ckpt, max_files=1).awaitTermination()
    first = S.read_bucketed(spark, target).count()
    for f in files[2:]:
        shutil.copy(f, source)
    S.run_ingest_stream(spark, source, target, ckpt, max_files=1).awaitTermination()
    # A rerun with nothing new changes nothing.
    S.run_ingest_stream(spark, source, target, ckpt, max_files=1).awaitTermination()
    got = S.read_bucketed(spark, target, R.SCHEMA)
    assert 0 < first <= got.count()
    C.assert_same(got, C.duck(tiny), readings_jobs.INGEST_READINGS_SQL)


def test_merging_a_batch_twice_changes_nothing(spark, tiny):
    target = tempfile.mkdtemp(prefix="merge-") + "/t"
    raw = spark.read.parquet(table_path(tiny, "air_readings"))
    S.merge_readings(spark, target, raw)
    once = sorted(S.read_bucketed(spark, target).collect())
    S.merge_readings(spark, target, raw.where(F.col("batch") == "current"))
    assert sorted(S.read_bucketed(spark, target).collect()) == once


def test_replaced_file_and_new_model_start_the_streams_anew(spark, tiny):
    from truckwise.operators import boosting as B
    from truckwise.plans import modeling as M
    from truckwise.streaming import alerts as A

    folder = tempfile.mkdtemp(prefix="replaced-")
    path = table_path(folder, "air_readings")
    raw = spark.read.parquet(table_path(tiny, "air_readings"))

    def put(rows):
        rows.toPandas().astype({"recorded_at": "datetime64[us]", "ingested_at": "datetime64[us]"}).to_parquet(
            path, index=False, schema=pa_schema)

    import pyarrow.parquet as pq

    pa_schema = pq.read_schema(table_path(tiny, "air_readings"))
    for rows in (raw.where("reading_id % 2 = 0"), raw):
        put(rows)
        got = S.stream_ingest_readings(spark, folder)
        assert sorted(r[0] for r in got.select("reading_id").collect()) == sorted(
            r[0] for r in current_readings(spark, folder).select("reading_id").collect())
    latest = current_readings(spark, folder).where(F.col("batch") == "current")
    for rounds in (2, 4):
        saved = M.train_and_save(spark, folder, B.Settings(max_iter=rounds, max_depth=3, step_size=0.3))
        want = A.score_readings(saved, latest).where(F.col("score") >= saved.threshold)
        got = A.stream_inspection_alerts(spark, folder)
        assert sorted((r["reading_id"], round(r["score"], 12)) for r in got.collect()) == sorted(
            (r["reading_id"], round(r["score"], 12)) for r in want.collect())


def test_schema_mismatch_fails(spark, tmp_path):
    bad = spark.read.parquet(table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "air_readings"))
    path = str(tmp_path / "air_readings.parquet")
    bad.withColumn("ka_000", F.col("ka_000").cast("string")).write.parquet(path)
    with pytest.raises(R.SchemaMismatch):
        R.read_raw(spark, path)


def test_alert_stream_equals_batch_scoring(spark, tiny):
    from truckwise.operators import boosting as B
    from truckwise.plans import modeling as M
    from truckwise.streaming import alerts as A

    data = M.ModelData(spark, tiny)
    settings = B.Settings(max_iter=5, max_depth=3, step_size=0.3)
    model = B.fit(data.split("train"), settings)
    path = tempfile.mkdtemp(prefix="alert-model-")
    threshold = M.choose_threshold(model, data.split("valid"))
    M.save_model(spark, path, model, data.prep, settings, threshold)
    saved = M.load_model(spark, path)

    files = _arrival_files(spark, tiny, 4)
    source = tempfile.mkdtemp(prefix="alert-src-")
    base = tempfile.mkdtemp(prefix="alert-work-")
    for f in files[:2]:
        shutil.copy(f, source)
    A.run_alert_stream(spark, saved, source, base, max_files=1).awaitTermination()
    for f in files[2:]:
        shutil.copy(f, source)
    A.run_alert_stream(spark, saved, source, base, max_files=1).awaitTermination()
    got = sorted((r["reading_id"], round(r["score"], 12)) for r in A.read_alerts(spark, base).collect())

    latest = current_readings(spark, tiny).where(F.col("batch") == "current")
    want_df = A.score_readings(saved, latest).where(F.col("score") >= saved.threshold)
    want = sorted((r["reading_id"], round(r["score"], 12)) for r in want_df.collect())
    assert got == want
