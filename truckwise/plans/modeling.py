"""Model jobs: prepared feature tables, cost-weighted boosted trees, the cost-driven search,
threshold choice, scoring and the inspection list.

Artifacts live under the work folder of the input tables (see
``truckwise.session.work_dir``), in a folder per state of the readings' files,
so changed readings never meet artifacts made from older ones:

    prepared/<readings>/<version>/{train,valid,test,plan,drop_list}
    tuning/<readings>/<search>/trial_NNNNN    one record per finished trial
    model/<readings>/<version>/{gbt,prep,meta}

Versions are written whole before they are published. Prepared rows are built
when missing. Scoring jobs never train: they need a model that
``tune_and_train`` or ``train_and_save`` saved, and fail without one.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from truckwise.functions.columns import as_number
from truckwise.operators import attribution as A
from truckwise.operators import boosting as B
from truckwise.operators import evaluation as E
from truckwise.operators import impute as I
from truckwise.operators import profile as P
from truckwise.operators import prune as PR
from truckwise.plans import features as FE
from truckwise.plans.inputs import artifact_dir, current_readings, labelled
from truckwise.plans.readings_jobs import latest_per_vehicle, with_home_depot
from truckwise.session import work_dir
from truckwise.sources import readings as R
from truckwise.sources import store

SPLITS = ("train", "valid", "test")
SEARCH_SEED = 7
TRIALS = 100
# Thresholds 0.001 + i * 0.0005 over all of (0, 1), for models whose cheapest
# cut may lie outside the default grid.
WIDE_GRID = [0.001 + i * 0.0005 for i in range(1998)]
WEIGHTED_SETTINGS = B.Settings(max_iter=100, max_depth=5, step_size=0.1)
# The candidate priced by ``trial_cost`` when none is given: a point inside
# the search space at its shortest number of rounds.
CANDIDATE = B.Settings(max_iter=50, step_size=0.1, max_depth=4, min_instances=20, subsample=0.8,
                       feature_fraction=0.8, min_info_gain=1e-6)


# ---------------------------------------------------------------------------
# Preparation: plans fitted on train, applied to any readings.

@dataclass
class Preparation:
    """Everything needed to turn cleaned readings into model rows."""

    features: list[str]
    numeric: dict[str, float]
    binary: dict[str, float]
    categorical: dict[str, str] = field(default_factory=dict)
    dropped: list[tuple[str, str, float]] = field(default_factory=list)

    def apply(self, readings: DataFrame, keep=("reading_id",)) -> DataFrame:
        """Filled, pruned feature columns (doubles, never null) beside ``keep``."""
        cols = []
        for f in self.features:
            raw = as_number(readings, f)
            fill = self.numeric.get(f, self.binary.get(f))
            cols.append(F.coalesce(raw, F.lit(float(fill))).alias(f))
        return readings.select(*keep, *cols)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, i, "feature", None, None) for i, f in enumerate(self.features)]
        rows += [(f, None, "numeric", float(v), None) for f, v in self.numeric.items()]
        rows += [(f, None, "binary", float(v), None) for f, v in self.binary.items()]
        rows += [(f, None, "categorical", None, v) for f, v in self.categorical.items()]
        rows += [(d, i, "dropped", float(r), k) for i, (d, k, r) in enumerate(self.dropped)]
        return spark.createDataFrame(rows, "feature string, position int, role string, value double, text string")

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Preparation":
        rows = df.collect()

        def by_role(role: str) -> list:
            return [r for r in rows if r["role"] == role]

        return cls(
            features=[r["feature"] for r in sorted(by_role("feature"), key=lambda r: r["position"])],
            numeric={r["feature"]: r["value"] for r in by_role("numeric")},
            binary={r["feature"]: r["value"] for r in by_role("binary")},
            categorical={r["feature"]: r["text"] for r in by_role("categorical")},
            dropped=[(r["feature"], r["text"], r["value"]) for r in sorted(by_role("dropped"), key=lambda r: r["position"])],
        )


def fit_preparation(tf: FE.TrainingFeatures) -> Preparation:
    """Imputation plans and the higher-variance drop list, fitted on the training rows only."""
    numeric = I.fill_values(FE.numeric_plan(tf))
    categorical = I.fill_values(FE.categorical_plan(tf))
    drops = FE.drop_list(tf, PR.HIGHER_VARIANCE)
    dropped = {d for d, _, _ in drops}
    facts = {r["feature"]: r for r in tf.profile.stats.select("feature", "kind", "n", "mean").collect()}
    binary = {}
    for f, r in facts.items():
        if r["kind"] == P.BINARY and r["n"] > 0:
            # Most frequent of 0 and 1 on train; a tie goes to 0.
            binary[f] = 1.0 if r["mean"] > 0.5 else 0.0
    kept = [f for f in R.FEATURES if f not in dropped and (f in numeric or f in binary)]
    return Preparation(kept, {f: numeric[f] for f in kept if f in numeric},
                       {f: binary[f] for f in kept if f in binary}, categorical, drops)


def write_prepared(spark: SparkSession, folder: str) -> tuple[str, Preparation]:
    """Fit on train, apply to the labelled readings of every split, write one table per split."""
    out = store.new_version(artifact_dir(spark, folder, "prepared"))
    tf = FE.TrainingFeatures(spark, folder)
    prep = fit_preparation(tf)
    tf.rows.unpersist()
    lab = labelled(tf.readings)
    rows = prep.apply(lab, keep=("reading_id", "split", F.col("label").cast("int").alias("label")))
    # Three writes read the same prepared rows; compute them once.
    rows = rows.persist()
    for split in SPLITS:
        rows.where(F.col("split") == split).write.mode("overwrite").parquet(f"{out}/{split}")
    rows.unpersist()
    prep.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{out}/plan")
    PR.drops_frame(spark, prep.dropped).coalesce(1).write.mode("overwrite").parquet(f"{out}/drop_list")
    store.publish(spark, out)
    return out, prep


def ensure_prepared(spark: SparkSession, folder: str) -> tuple[str, Preparation]:
    out = store.latest_version(spark, artifact_dir(spark, folder, "prepared"))
    if out is None:
        return write_prepared(spark, folder)
    return out, Preparation.from_frame(spark.read.parquet(f"{out}/plan"))


def prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    """Model-ready rows of every split in long form: (reading_id, split, label, feature, value)."""
    out, prep = write_prepared(spark, folder)
    wide = spark.read.parquet(*[f"{out}/{s}" for s in SPLITS])
    cells = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in prep.features]
    return wide.select("reading_id", "split", "label", F.explode(F.array(*cells)).alias("_c")).select(
        "reading_id", "split", "label", "_c.feature", "_c.value")


# ---------------------------------------------------------------------------
# Model inputs and fitting.

class ModelData:
    """Prepared splits as (reading_id, split, label, weight, features) rows.

    They are read from their files each time: boosting needs the memory for its own copy of the rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.path, self.prep = ensure_prepared(spark, folder)

    def split(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(f"{self.path}/{name}")
        df = VectorAssembler(inputCols=self.prep.features, outputCol="features").transform(df)
        return df.select("reading_id", "split", "label", B.weight_column().alias("weight"), "features")


def valid_cost(model: GBTClassificationModel, valid: DataFrame) -> float:
    """Validation cost at the tuning cut, score > 0.5."""
    scored = B.positive_score(model, valid, ["label"])
    row = E.decision_cost(scored, [], threshold=0.5, strict=True).first()
    return float(row["cost"])


def trial_record(trial: int, s: B.Settings, cost: float) -> tuple:
    return (trial, s.max_iter, s.step_size, s.max_depth, s.min_instances, s.subsample, s.feature_fraction,
            s.min_info_gain, cost)


TRIAL_SCHEMA = ("trial int, max_iter int, step_size double, max_depth int, min_instances int, subsample double, "
                "feature_fraction double, min_info_gain double, valid_cost double")


def recorded_trials(spark: SparkSession, trials_dir: str) -> dict[int, tuple]:
    """Completed trial records; a record whose write did not finish is ignored and its trial reruns."""
    names = [n for n in store.list_dirs(spark, trials_dir)
             if n.startswith("trial_") and store.exists(spark, f"{trials_dir}/{n}/_SUCCESS")]
    if not names:
        return {}
    rows = spark.read.schema(TRIAL_SCHEMA).parquet(*[f"{trials_dir}/{n}" for n in names]).collect()
    return {r["trial"]: tuple(r) for r in rows}


def search_dir(spark: SparkSession, folder: str, kind: str, seed: int, space: B.SearchSpace = B.SearchSpace()) -> str:
    """The folder of one search's records; another seed or space has its own."""
    search = hashlib.sha1(repr((seed, space)).encode()).hexdigest()[:12]
    return f"{artifact_dir(spark, folder, kind)}/{search}"


def run_search(data: ModelData, trials_dir: str, n_trials: int = TRIALS, seed: int = SEARCH_SEED,
               space: B.SearchSpace = B.SearchSpace(), parallelism: int = 3, stop_after: int | None = None):
    """Run trials 1..n_trials not yet recorded in ``trials_dir``; record each as it finishes.

    ``stop_after`` ends the run once that many trials are recorded, as an
    interrupted run would.  Returns (all records by trial, models fitted now).
    """
    spark = data.spark
    train, valid = data.split("train"), data.split("valid")
    done = {t: r for t, r in recorded_trials(spark, trials_dir).items() if t <= n_trials}
    todo = [t for t in range(1, n_trials + 1) if t not in done]
    if stop_after is not None:
        todo = todo[: max(0, stop_after - len(done))]
    models: dict[int, GBTClassificationModel] = {}

    def one(trial: int):
        settings = space.draw(seed, trial)
        model = B.fit(train, settings)
        cost = valid_cost(model, valid)
        record = trial_record(trial, settings, cost)
        spark.createDataFrame([record], TRIAL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{trials_dir}/trial_{trial:05d}")
        return trial, record, model

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for trial, record, model in pool.map(one, todo):
            done[trial] = record
            models[trial] = model
    return done, models


def trials_frame(spark: SparkSession, records: dict[int, tuple]) -> DataFrame:
    """One row per trial in order; best marks the lowest valid cost, ties to the earliest trial."""
    ordered = [records[t] for t in sorted(records)]
    best = min(ordered, key=lambda r: (r[-1], r[0]))[0] if ordered else None
    rows = [(*r, r[0] == best) for r in ordered]
    return spark.createDataFrame(rows, TRIAL_SCHEMA + ", best boolean")


def settings_of(record: tuple) -> B.Settings:
    _, it, step, depth, leaf, sub, frac, gain, _ = record[:9]
    return B.Settings(int(it), float(step), int(depth), int(leaf), float(sub), float(frac), float(gain))


def best_record(records: dict[int, tuple]) -> tuple:
    return min(records.values(), key=lambda r: (r[-1], r[0]))


# ---------------------------------------------------------------------------
# Saved model: estimator, preparation, costs and threshold together.

def choose_threshold(model: GBTClassificationModel, valid: DataFrame, grid=None) -> dict:
    scored = B.positive_score(model, valid, ["label"])
    best = E.cheapest_threshold(E.cost_curve(scored, [], grid), []).first()
    return {"grid_index": int(best["grid_index"]), "threshold": float(best["threshold"]), "valid_cost": float(best["cost"])}


def save_model(spark: SparkSession, path: str, model: GBTClassificationModel, prep: Preparation,
               settings: B.Settings, threshold: dict, costs: E.Costs = E.DEFAULT_COSTS) -> None:
    """Write all parts of a model to ``path``, which must not hold one yet, and mark it complete last."""
    model.write().save(f"{path}/gbt")
    prep.to_frame(spark).coalesce(1).write.parquet(f"{path}/prep")
    meta = [(threshold["grid_index"], threshold["threshold"], threshold["valid_cost"], costs.tp, costs.fp, costs.fn,
             *settings.as_row().values())]
    schema = ("grid_index int, threshold double, valid_cost double, cost_tp int, cost_fp int, cost_fn int, "
              "max_iter int, step_size double, max_depth int, min_instances int, subsample double, "
              "feature_fraction double, min_info_gain double")
    spark.createDataFrame(meta, schema).coalesce(1).write.parquet(f"{path}/meta")
    store.publish(spark, path)


@dataclass
class SavedModel:
    path: str
    model: GBTClassificationModel
    prep: Preparation
    meta: dict

    @property
    def threshold(self) -> float:
        return float(self.meta["threshold"])


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Restore a saved model with its preparation and threshold; a missing model is an error."""
    if not store.exists(spark, f"{path}/{store.COMPLETE}"):
        raise FileNotFoundError(f"no saved model at {path}")
    model = GBTClassificationModel.load(f"{path}/gbt")
    prep = Preparation.from_frame(spark.read.parquet(f"{path}/prep"))
    meta = spark.read.parquet(f"{path}/meta").first().asDict()
    return SavedModel(path, model, prep, meta)


def tune_and_train(spark: SparkSession, folder: str, n_trials: int = TRIALS, seed: int = SEARCH_SEED,
                  space: B.SearchSpace = B.SearchSpace()) -> DataFrame:
    """Search, refit the best on train alone (weighted, seed 42), choose its threshold on valid, and save."""
    data = ModelData(spark, folder)
    records, models = run_search(data, search_dir(spark, folder, "tuning", seed, space), n_trials, seed, space)
    best = best_record(records)
    settings = settings_of(best)
    # A trial is already a weighted fit on train alone with seed 42, so a
    # model fitted in this run is the refit; otherwise fit it again.
    model = models.get(best[0]) or B.fit(data.split("train"), settings)
    publish_model(data, model, settings)
    return trials_frame(spark, records)


def publish_model(data: ModelData, model: GBTClassificationModel, settings: B.Settings) -> SavedModel:
    """Choose the model's threshold on valid and make it the saved model of these readings."""
    threshold = choose_threshold(model, data.split("valid"))
    path = store.new_version(artifact_dir(data.spark, data.folder, "model"))
    save_model(data.spark, path, model, data.prep, settings, threshold)
    return load_model(data.spark, path)


def train_and_save(spark: SparkSession, folder: str, settings: B.Settings = WEIGHTED_SETTINGS) -> SavedModel:
    """Fit known settings without a search and save the model."""
    data = ModelData(spark, folder)
    fitted = weighted_model(spark, folder, data) if settings == WEIGHTED_SETTINGS else B.fit(data.split("train"), settings)
    return publish_model(data, fitted, settings)


def saved_model(spark: SparkSession, folder: str) -> SavedModel:
    """The newest model saved for the readings as they are now; having none is an error.

    To score new readings with a model of older ones, load it by its path with ``load_model``.
    """
    models = artifact_dir(spark, folder, "model")
    path = store.latest_version(spark, models)
    if path is None:
        raise FileNotFoundError(f"no saved model in {models}")
    return load_model(spark, path)


# ---------------------------------------------------------------------------
# Registered jobs.

def train_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """100 weighted rounds of depth 5 at step 0.1 (seed 42) on train; valid scores."""
    data = ModelData(spark, folder)
    model = weighted_model(spark, folder, data)
    return B.positive_score(model, data.split("valid"), ["reading_id", "label"])


def weighted_model(spark: SparkSession, folder: str, data: ModelData | None = None) -> GBTClassificationModel:
    models = artifact_dir(spark, folder, "weighted_model")
    path = store.latest_version(spark, models)
    if path is not None:
        return GBTClassificationModel.load(f"{path}/gbt")
    data = data or ModelData(spark, folder)
    model = B.fit(data.split("train"), WEIGHTED_SETTINGS)
    path = store.new_version(models)
    model.write().save(f"{path}/gbt")
    store.publish(spark, path)
    return model


def trial_cost(spark: SparkSession, folder: str, settings: B.Settings | None = None) -> DataFrame:
    """One candidate setting fitted weighted on train and priced on valid at score > 0.5."""
    data = ModelData(spark, folder)
    s = settings or CANDIDATE
    cost = valid_cost(B.fit(data.split("train"), s), data.split("valid"))
    row = (s.max_iter, s.step_size, s.max_depth, s.min_instances, s.subsample, s.feature_fraction, s.min_info_gain,
           cost, -cost)
    return spark.createDataFrame([row], "max_iter int, step_size double, max_depth int, min_instances int, "
                                        "subsample double, feature_fraction double, min_info_gain double, "
                                        "valid_cost double, objective double")


def tune_by_cost(spark: SparkSession, folder: str, n_trials: int = TRIALS, seed: int = SEARCH_SEED,
                 space: B.SearchSpace = B.SearchSpace()) -> DataFrame:
    """One row per trial of the search for the settings with the lowest validation cost."""
    data = ModelData(spark, folder)
    records, _ = run_search(data, search_dir(spark, folder, "tuning", seed, space), n_trials, seed, space)
    return trials_frame(spark, records)


def resume_tuning(spark: SparkSession, folder: str, n_trials: int = TRIALS, seed: int = SEARCH_SEED,
                  space: B.SearchSpace = B.SearchSpace()) -> DataFrame:
    """Run the search until it is stopped after one trial, then restart it from its records to the end."""
    data = ModelData(spark, folder)
    trials_dir = search_dir(spark, folder, "resume", seed, space)
    run_search(data, trials_dir, n_trials, seed, space, stop_after=1)
    records, _ = run_search(data, trials_dir, n_trials, seed, space)
    return trials_frame(spark, records)


def refit_best(spark: SparkSession, folder: str, weighted: bool = True, n_trials: int = TRIALS,
               seed: int = SEARCH_SEED, space: B.SearchSpace = B.SearchSpace()) -> DataFrame:
    """Refit the cheapest trial's settings on train alone and score valid."""
    data = ModelData(spark, folder)
    records, models = run_search(data, search_dir(spark, folder, "tuning", seed, space), n_trials, seed, space)
    best = best_record(records)
    # A trial fitted in this run is the weighted refit already.
    model = (models.get(best[0]) if weighted else None) or B.fit(data.split("train"), settings_of(best), weighted)
    return B.positive_score(model, data.split("valid"), ["reading_id", "label"])


def validation_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Validation log-loss (unweighted) and cost at score > 0.5 after each boosting round."""
    data = ModelData(spark, folder)
    model = weighted_model(spark, folder, data)
    return B.round_curve(model, data.split("valid"))


def model_rows(spark: SparkSession, folder: str, saved: SavedModel, splits=("valid", "test")) -> DataFrame:
    """Labelled readings of ``splits``, prepared the way the saved model was trained."""
    readings = labelled(current_readings(spark, folder)).where(F.col("split").isin(*splits))
    rows = saved.prep.apply(readings, keep=("reading_id", "split", F.col("label").cast("int").alias("label")))
    return VectorAssembler(inputCols=saved.prep.features, outputCol="features").transform(rows)


def predict_label(spark: SparkSession, folder: str) -> DataFrame:
    saved = saved_model(spark, folder)
    scored = B.positive_score(saved.model, model_rows(spark, folder, saved), ["reading_id", "split"])
    return scored.select("reading_id", "split", "score", E.predict("score", 0.5, strict=True).alias("prediction"))


def predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    saved = saved_model(spark, folder)
    return B.class_probabilities(saved.model, model_rows(spark, folder, saved), ["reading_id", "split"])


def model_load(spark: SparkSession, folder: str) -> DataFrame:
    """Score valid and test with the restored model and its saved threshold, without training."""
    saved = saved_model(spark, folder)
    scored = B.positive_score(saved.model, model_rows(spark, folder, saved), ["reading_id", "split", "label"])
    return scored.select("reading_id", "split", "label", "score",
                         E.predict("score", saved.threshold).alias("prediction"))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Split count per model feature over all trees; unused features count 0."""
    saved = saved_model(spark, folder)
    counts = B.split_counts(spark, f"{saved.path}/gbt")
    names = spark.createDataFrame(list(enumerate(saved.prep.features)), "feature_index int, feature string")
    joined = names.join(counts, "feature_index", "left").select(
        "feature", "feature_index", F.coalesce("importance", F.lit(0)).cast("long").alias("importance"))
    # One row per model feature.
    w = Window.orderBy(F.col("importance").desc(), "feature_index")
    return joined.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def threshold_and_evaluate(spark: SparkSession, folder: str, grid=None) -> DataFrame:
    """Sweep the grid on valid with the saved model, then measure test at the cheapest threshold."""
    saved = saved_model(spark, folder)
    valid = B.positive_score(saved.model, model_rows(spark, folder, saved, ["valid"]), ["label"])
    best = E.cheapest_threshold(E.cost_curve(valid, [], grid), []).first()
    t = float(best["threshold"])
    test = B.positive_score(saved.model, model_rows(spark, folder, saved, ["test"]), ["label"]).persist()
    counts = E.outcome_counts(test, [], E.predict("score", t)).first()
    auc = E.roc_auc(test.withColumn("_all", F.lit(1)), ["_all"]).first()["auc"]
    tp, fp, fn, tn = (int(counts[k]) for k in ("tp", "fp", "fn", "tn"))
    c = E.DEFAULT_COSTS
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    n = tp + fp + fn + tn
    row = (int(best["grid_index"]), t, float(best["cost"]), tp, fp, fn, tn, float(c.tp * tp + c.fp * fp + c.fn * fn),
           (tp + tn) / n if n else 0.0, precision, recall, f1, auc)
    test.unpersist()
    return spark.createDataFrame([row], "grid_index int, threshold double, valid_cost double, tp bigint, fp bigint, "
                                        "fn bigint, tn bigint, cost double, accuracy double, precision double, "
                                        "recall double, f1 double, roc_auc double")


def inspection_list(spark: SparkSession, folder: str) -> DataFrame:
    """Score each vehicle's newest snapshot and write the vehicles at or above the saved threshold."""
    saved = saved_model(spark, folder)
    newest = latest_per_vehicle(current_readings(spark, folder), ("reading_id", "recorded_at"))
    readings = current_readings(spark, folder).join(newest.select("reading_id"), "reading_id", "left_semi")
    rows = saved.prep.apply(readings, keep=("vehicle_id", "reading_id", "recorded_at"))
    rows = VectorAssembler(inputCols=saved.prep.features, outputCol="features").transform(rows)
    scored = B.positive_score(saved.model, rows, ["vehicle_id", "reading_id", "recorded_at"])
    listed = with_home_depot(scored.where(F.col("score") >= saved.threshold), spark, folder).select(
        "vehicle_id", "reading_id", "recorded_at", "score", "depot_id", "depot_name")
    target = work_dir(spark, folder, "inspection_list")
    listed.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def inspection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """How much every model feature pushed the fault score of each listed vehicle up or down, in log-odds."""
    saved = saved_model(spark, folder)
    listed = inspection_list(spark, folder).select("vehicle_id", "reading_id")
    readings = current_readings(spark, folder).drop("vehicle_id").join(listed, "reading_id")
    rows = saved.prep.apply(readings, keep=("vehicle_id", "reading_id"))
    leaves = A.model_leaves(spark, saved.model, f"{saved.path}/gbt")
    return A.explain(rows, ["vehicle_id", "reading_id"], saved.prep.features, leaves)


def export_model(spark: SparkSession, saved: SavedModel, path: str) -> DataFrame:
    """Write a saved model, its preparation and its threshold to ``path``; one row per part written."""
    meta = saved.meta
    settings = B.Settings(**{k: meta[k] for k in B.Settings().as_row()})
    threshold = {k: meta[k] for k in ("grid_index", "threshold", "valid_cost")}
    costs = E.Costs(meta["cost_tp"], meta["cost_fp"], meta["cost_fn"])
    save_model(spark, path, saved.model, saved.prep, settings, threshold, costs)
    parts = [("gbt", f"{path}/gbt/data"), ("prep", f"{path}/prep"), ("meta", f"{path}/meta")]
    rows = [(name, p, spark.read.parquet(p).count()) for name, p in parts]
    return spark.createDataFrame(rows, "part string, path string, rows bigint")


def model_save(spark: SparkSession, folder: str) -> DataFrame:
    """Save the tuned model with its plan, drop list, features, costs and threshold to a fresh folder."""
    saved = saved_model(spark, folder)
    return export_model(spark, saved, work_dir(spark, folder, "exports", uuid.uuid4().hex))
