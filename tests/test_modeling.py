"""Model behaviour on the smallest tables with short fits: persistence, determinism, search restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from truckwise.operators import boosting as B
from truckwise.operators import evaluation as E
from truckwise.plans import modeling as M
from truckwise.sources import store

QUICK = B.Settings(max_iter=6, max_depth=3, step_size=0.3, min_instances=5)
SMALL_SPACE = B.SearchSpace(rounds=(3, 6), depth=(2, 3))


@pytest.fixture(scope="module")
def data(spark, tiny):
    return M.ModelData(spark, tiny)


@pytest.fixture(scope="module")
def fitted(data):
    return B.fit(data.split("train"), QUICK)


def test_prepared_rows_have_no_gaps(spark, data):
    for split in M.SPLITS:
        df = spark.read.parquet(f"{data.path}/{split}")
        nulls = df.select(*[F.count_if(F.col(f).isNull()).alias(f) for f in data.prep.features]).first()
        assert sum(nulls) == 0
    assert "kw_000" not in data.prep.features  # all-missing columns never reach the model


def test_save_load_gives_same_scores(spark, data, fitted):
    path = tempfile.mkdtemp(prefix="model-")
    M.save_model(spark, path, fitted, data.prep, QUICK, {"grid_index": 0, "threshold": 0.5, "valid_cost": 0.0})
    saved = M.load_model(spark, path)
    a = {r["reading_id"]: r["score"] for r in B.positive_score(fitted, data.split("valid"), ["reading_id"]).collect()}
    b = {r["reading_id"]: r["score"] for r in B.positive_score(saved.model, data.split("valid"), ["reading_id"]).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) <= 1e-12 for k in a)
    assert saved.prep.features == data.prep.features and saved.threshold == 0.5


def test_missing_model_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        M.load_model(spark, tempfile.mkdtemp(prefix="empty-") + "/none")


def test_probabilities_sum_to_one(data, fitted):
    rows = B.class_probabilities(fitted, data.split("valid"), ["reading_id"]).collect()
    assert all(0 <= r["p_pos"] <= 1 and abs(r["p_neg"] + r["p_pos"] - 1) <= 1e-12 for r in rows)


def test_same_seed_same_scores(data):
    a = B.positive_score(B.fit(data.split("train"), QUICK), data.split("valid"), ["reading_id"]).collect()
    b = B.positive_score(B.fit(data.split("train"), QUICK), data.split("valid"), ["reading_id"]).collect()
    assert sorted(a) == sorted(b)


def test_rows_stored_otherwise_give_the_same_scores(data):
    settings = B.Settings(max_iter=6, max_depth=3, step_size=0.3, subsample=0.8, feature_fraction=0.8)
    valid = data.split("valid")
    two, five = (sorted(B.positive_score(B.fit(data.split("train").repartition(n), settings), valid,
                                         ["reading_id"]).collect()) for n in (2, 5))
    assert two == five


def test_nothing_else_fills_the_memory_that_boosting_needs(spark, tiny, monkeypatch):
    made, features = [], M.FE.TrainingFeatures
    monkeypatch.setattr(M.FE, "TrainingFeatures", lambda *args: made.append(features(*args)) or made[-1])
    M.write_prepared(spark, tiny)
    assert made and not made[0].rows.storageLevel.useMemory
    assert not M.ModelData(spark, tiny).split("train").storageLevel.useMemory
    assert not B.classifier(QUICK).getCacheNodeIds()


def test_split_counts_cover_every_inner_node(spark, fitted):
    path = tempfile.mkdtemp(prefix="trees-") + "/gbt"
    fitted.write().save(path)
    counts = B.split_counts(spark, path).collect()
    assert sum(r["importance"] for r in counts) == sum((t.numNodes - 1) // 2 for t in fitted.trees)


@pytest.fixture()
def own_folder(spark, tiny):
    """A private copy of the readings, whose files a test may change."""
    folder = tempfile.mkdtemp(prefix="fleet-")
    spark.read.parquet(f"{tiny}/air_readings.parquet").write.parquet(f"{folder}/air_readings.parquet")
    return folder


def test_scoring_needs_a_model_of_these_readings(spark, own_folder):
    for job in (M.predict_label, M.predict_proba, M.model_load):
        with pytest.raises(FileNotFoundError):
            job(spark, own_folder)
    saved = M.train_and_save(spark, own_folder, QUICK)
    rows = M.predict_label(spark, own_folder).collect()
    assert rows and all(r["prediction"] == int(r["score"] > 0.5) for r in rows)
    again = M.model_load(spark, own_folder).collect()
    assert all(r["prediction"] == int(r["score"] >= saved.threshold) for r in again)
    assert {(r["reading_id"], r["score"]) for r in again} == {(r["reading_id"], r["score"]) for r in rows}
    row = M.threshold_and_evaluate(spark, own_folder).first()
    assert 0 <= row["grid_index"] <= 197
    assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == sum(r["split"] == "test" for r in rows)
    assert sum(r["importance"] for r in M.feature_importance(spark, own_folder).collect()) > 0
    # New files: neither the old model nor the old prepared rows may be used.
    before, _ = M.ensure_prepared(spark, own_folder)
    table = f"{own_folder}/air_readings.parquet"
    spark.read.parquet(table).limit(5).write.mode("append").parquet(table)
    with pytest.raises(FileNotFoundError):
        M.predict_label(spark, own_folder)
    assert M.artifact_dir(spark, own_folder, "prepared") not in before


def test_half_written_version_is_passed_over(spark):
    folder = tempfile.mkdtemp(prefix="versions-")
    assert store.latest_version(spark, folder) is None
    whole, half = store.new_version(folder), store.new_version(folder)
    for version in (whole, half):
        spark.range(3).write.parquet(f"{version}/part")
    store.publish(spark, whole)
    assert store.latest_version(spark, folder) == whole


def test_another_seed_or_space_has_its_own_trials(spark, tiny):
    first = M.tune_by_cost(spark, tiny, 2, seed=7, space=SMALL_SPACE).collect()
    other = M.tune_by_cost(spark, tiny, 1, seed=99, space=SMALL_SPACE).collect()
    assert len(first) == 2 and len(other) == 1 and other[0]["step_size"] != first[0]["step_size"]
    # A smaller budget returns its own trials only, unchanged.
    fewer = M.tune_by_cost(spark, tiny, 1, seed=7, space=SMALL_SPACE).collect()
    assert [r["valid_cost"] for r in fewer] == [first[0]["valid_cost"]]
    refit = M.refit_best(spark, tiny, n_trials=2, seed=7, space=SMALL_SPACE)
    cost = E.decision_cost(refit, [], 0.5, True).first()["cost"]
    assert cost == min(r["valid_cost"] for r in first)


def test_search_resumes_to_the_same_trials(spark, data):
    straight_dir = tempfile.mkdtemp(prefix="trials-a-")
    resumed_dir = tempfile.mkdtemp(prefix="trials-b-")
    straight, _ = M.run_search(data, straight_dir, 3, seed=11, space=SMALL_SPACE)
    M.run_search(data, resumed_dir, 3, seed=11, space=SMALL_SPACE, stop_after=1)
    assert sorted(M.recorded_trials(spark, resumed_dir)) == [1]
    resumed, models = M.run_search(data, resumed_dir, 3, seed=11, space=SMALL_SPACE)
    assert sorted(models) == [2, 3]
    assert resumed == straight
    table = M.trials_frame(spark, resumed).collect()
    assert [r["trial"] for r in table] == [1, 2, 3] and sum(r["best"] for r in table) == 1
    best = [r for r in table if r["best"]][0]
    assert best["valid_cost"] == min(r["valid_cost"] for r in table)
    for r in table:
        s = M.settings_of(tuple(r)[:9])
        assert 3 <= s.max_iter <= 6 and 2 <= s.max_depth <= 3 and 0.01 <= s.step_size <= 0.3
        assert 0.5 <= s.subsample <= 1 and 0.5 <= s.feature_fraction <= 1 and 1e-8 <= s.min_info_gain <= 10


def test_weighted_model_beats_both_policies(spark, data):
    model = B.fit(data.split("train"), B.Settings(max_iter=20, max_depth=4, step_size=0.1))
    scored = B.positive_score(model, data.split("valid"), ["label"])
    best = E.cheapest_threshold(E.cost_curve(scored, [], M.WIDE_GRID), []).first()["cost"]
    counts = scored.groupBy().agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
    assert best <= min(500 * counts["p"], 25 * counts["p"] + 10 * counts["n"])


def test_round_curve_ends_at_the_full_model(data, fitted):
    import math

    curve = B.round_curve(fitted, data.split("valid")).orderBy("round").collect()
    assert [r["round"] for r in curve] == list(range(1, QUICK.max_iter + 1))
    scored = B.positive_score(fitted, data.split("valid"), ["label"]).collect()
    ll = sum(-math.log(r["score"]) if r["label"] == 1 else -math.log(1 - r["score"]) for r in scored) / len(scored)
    cost = E.decision_cost(B.positive_score(fitted, data.split("valid"), ["label"]), [], 0.5, True).first()["cost"]
    assert curve[-1]["logloss"] == pytest.approx(ll, rel=1e-9)
    assert curve[-1]["cost"] == cost and all(float(r["cost"]).is_integer() for r in curve)
