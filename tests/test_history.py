"""State along truck histories: cut into pieces or whole, and never from the future."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from truckwise.operators import timeline as TL
from truckwise.plans import history


def test_pieces_equal_plain_walk(spark):
    random.seed(3)
    rows = [(random.choice("aaaaaaaaab"), random.randrange(300), i, random.choice([None, random.random()]),
             random.choice([None, random.randrange(9)])) for i in range(900)]
    events = spark.createDataFrame(rows, "key string, second long, id long, x double, n long").withColumn(
        "at", F.timestamp_seconds("second"))
    state = {"seen": (TL.LAST, "x"), "total": (TL.SUM, "n"), "most": (TL.MAX, "n"), "latest": (TL.LAST, "at")}
    expected, held = {}, {}
    for key, second, i, x, n in sorted(rows, key=lambda r: (r[1], r[2])):
        seen, total, most, latest = expected[i] = held.get(key, (None,) * 4)
        held[key] = (seen if x is None else x, total if n is None else (total or 0) + n,
                     most if n is None else max(n, -1 if most is None else most), second)
    for piece_rows in (20, 10_000):
        found = TL.state_before(events, ["key"], ["at", "id"], state, piece_rows)
        assert found.columns == [*events.columns, *state]
        got = found.select("id", "seen", "total", "most", F.unix_seconds("latest")).collect()
        assert {r[0]: tuple(r)[1:] for r in got} == expected


def test_busy_trucks_get_the_same_features(spark, tiny):
    for job in (history.history_features, history.breakdown_warnings):
        whole, pieces = job(spark, tiny).collect(), job(spark, tiny, piece_rows=40).collect()
        assert len(pieces) == len(whole) > 0
        assert set(pieces) == set(whole)


def test_later_rows_change_nothing(spark, tiny, tmp_path):
    """Leaving out everything after 2024 leaves the features of earlier snapshots as they are."""
    for name, when in (("air_readings", "recorded_at"), ("repair_ledger", "posted_at")):
        spark.read.parquet(f"{tiny}/{name}.parquet").where(f"{when} < timestamp '2024-01-01 00:00:00Z'").write.parquet(
            str(tmp_path / f"{name}.parquet"))
    early = set(history.history_features(spark, str(tmp_path)).collect())
    assert early and early <= set(history.history_features(spark, tiny).collect())


def test_no_scores_no_warnings(spark, tiny, tmp_path):
    for name in ("air_readings", "repair_ledger", "risk_scores"):
        spark.read.parquet(f"{tiny}/{name}.parquet").where("false" if name == "risk_scores" else "true").write.parquet(
            str(tmp_path / f"{name}.parquet"))
    assert history.breakdown_warnings(spark, str(tmp_path)).collect() == []
