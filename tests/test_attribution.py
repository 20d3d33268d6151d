"""Shapley values of tree ensembles against their definition, a sum over all subsets of features."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from truckwise.operators import attribution as A
from truckwise.operators import boosting as B
from truckwise.plans import modeling as M
from truckwise.sources import store

QUICK = B.Settings(max_iter=5, max_depth=4, step_size=0.3, min_instances=3)


@pytest.fixture(scope="module")
def saved(spark, tiny):
    """A quick model with a threshold so low that every vehicle is listed."""
    trained = M.train_and_save(spark, tiny, QUICK)
    path = store.new_version(M.artifact_dir(spark, tiny, "model"))
    M.save_model(spark, path, trained.model, trained.prep, QUICK, {"grid_index": 0, "threshold": 0.0, "valid_cost": 0.0})
    return M.load_model(spark, path)


def expected_margin(nodes, node, row, known):
    """A tree's prediction when only the features in ``known`` are."""
    if node["leftChild"] < 0:
        return node["prediction"]
    left, right = nodes[node["leftChild"]], nodes[node["rightChild"]]
    feature, cut = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
    if feature in known:
        return expected_margin(nodes, left if row[feature] <= cut else right, row, known)
    return sum(child["rawCount"] * expected_margin(nodes, child, row, known) for child in (left, right)) / node["rawCount"]


def test_equals_all_subsets(spark, saved):
    leaves = A.model_leaves(spark, saved.model, f"{saved.path}/gbt")
    trees = {}
    for r in spark.read.parquet(f"{saved.path}/gbt/data").select("treeID", "nodeData.*").collect():
        trees.setdefault(r["treeID"], {})[r["id"]] = r
    used = sorted({f for leaf in leaves for f in leaf.features})
    assert len(used) > 3
    values = np.random.default_rng(1).normal(0, 50, (4, len(saved.prep.features)))
    found = A.shapley_values(leaves, values)
    for row, parts in zip(values, found):
        expected = np.zeros(len(row))
        for i, weight in enumerate(saved.model.treeWeights):
            own = sorted({n["split"]["featureIndex"] for n in trees[i].values() if n["leftChild"] >= 0})
            for feature in own:
                others = [f for f in own if f != feature]
                for size in range(len(own)):
                    share = math.factorial(size) * math.factorial(len(own) - size - 1) / math.factorial(len(own))
                    for known in itertools.combinations(others, size):
                        expected[feature] += 2 * weight * share * (
                            expected_margin(trees[i], trees[i][0], row, {*known, feature})
                            - expected_margin(trees[i], trees[i][0], row, set(known)))
        assert np.allclose(parts, expected, atol=1e-9)
        assert all(parts[f] == 0 for f in range(len(row)) if f not in used)


def test_reasons_add_up_to_the_score(spark, tiny, saved):
    listed = {r["vehicle_id"]: r for r in M.inspection_list(spark, tiny).collect()}
    reasons = {}
    for r in M.inspection_reasons(spark, tiny).collect():
        reasons.setdefault(r["vehicle_id"], []).append(r)
    assert reasons.keys() == listed.keys() and listed
    for vehicle, found in reasons.items():
        score = listed[vehicle]["score"]
        total = found[0]["base"] + sum(r["contribution"] for r in found)
        assert abs(total - math.log(score / (1 - score))) < 1e-6
        assert {r["reading_id"] for r in found} == {listed[vehicle]["reading_id"]}
        ordered = sorted(found, key=lambda r: (-r["contribution"], r["feature"]))
        assert [r["rank"] for r in ordered] == list(range(1, len(saved.prep.features) + 1))
