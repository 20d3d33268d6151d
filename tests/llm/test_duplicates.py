"""Repeated lines, near-duplicate texts and near-duplicate vectors against brute force."""

from __future__ import annotations

import random

import numpy as np

from truckwise.llm import lines, near_text, near_vectors
from truckwise.llm.components import connected_components


def groups(pairs, nodes):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    expected = groups(pairs, {n for p in pairs for n in p})
    assert {r["node"]: r["component"] for r in found} == {n: c for n, c in expected.items() if n != c}


def linked_texts(texts):
    sets = {i: {*near_text.shingles(t).tolist()} for i, t in texts.items()}
    return sets, [(a, b) for a in texts for b in texts if a < b and sets[a]
                  and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]


def crowd(n):
    """Texts around one long passage, most of them just too different to be linked."""
    draw = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(100))
    return {i: f"{passage} " + " ".join(f"o{draw.randrange(10**6)}" for _ in range(draw.randrange(12, 30)))
            for i in range(n)}


def test_near_texts_in_a_crowded_region(documents):
    texts = crowd(400)
    _, pairs = linked_texts(texts)
    found = near_text.near_duplicates(documents([*texts.items()])).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == groups(pairs, texts)


def test_links_between_join_all_linked_components(spark):
    texts = crowd(150)
    sets, pairs = linked_texts(texts)
    rows = [(i, i, near_text.shingles(t).view("int64").tolist()) for i, t in texts.items()]
    found = near_text.links_between(spark.createDataFrame(rows, "id long, component long, hashes array<long>"))
    found = {(min(r), max(r)) for r in found.collect()}
    assert found and found <= set(pairs)
    assert groups(found, texts) == groups(pairs, texts)


def test_near_texts(documents):
    draw = random.Random(5)
    base = [f"w{draw.randrange(9999)}" for _ in range(120)]
    texts = {0: None, 1: "", 2: "two words", 3: "TWO\twords", 4: "two  words more", 5: " ".join(base)}
    for i in range(6, 60):  # copies with one to seven changed words, on both sides of the threshold
        copy = list(base)
        for _ in range(i % 8):
            copy[draw.randrange(len(copy))] = f"x{draw.randrange(9999)}"
        texts[i] = " ".join(copy)
    found = near_text.near_duplicates(documents([*texts.items(), (None, "no key")])).collect()
    sets, pairs = linked_texts(texts)
    assert {r["doc_id"]: r["component_id"] for r in found} == groups(pairs, texts)
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}


def test_near_texts_of_an_empty_table(documents):
    assert near_text.near_duplicates(documents([])).count() == 0


def test_repeated_lines(documents):
    shared = "A line that comes back"
    rows = [(3, f"{shared}\nown text of three\nshort"), (1, f" {shared.upper()}\t\n{shared}\nshort"), (2, None),
            (4, f"x\n{shared}\r\n\nshort"), (4, f"x\n{shared}\r\n\nshort"), (None, shared), (9, "")]
    docs = documents(rows)
    found = sorted((str(r["doc_id"]), r["text"], r["n_lines"], r["n_dropped"])
                   for r in lines.drop_repeated_lines(docs, batches=3).collect())
    assert found == sorted([
        ("3", "own text of three\nshort", 3, 1), ("1", rows[1][1], 3, 0), ("2", "", 1, 0),
        ("4", "x\n\nshort", 4, 1), ("4", "x\n\nshort", 4, 1), ("None", shared, 1, 0), ("9", "", 1, 0)])
    assert lines.clean_lines(docs).columns == docs.columns
    assert lines.drop_repeated_lines(documents([])).count() == 0


def test_near_vectors(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    rows = (centres[draw.integers(0, 40, 1500)] + 0.2 * draw.normal(size=(1500, 16))).tolist()
    rows[10:14] = [rows[9]] * 4
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in near_vectors.near_duplicate_links(table).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    counts = linked.sum(axis=1) - 1
    got = np.array([found[i]["n_links"] for i in range(1500)])
    assert (got <= counts).all() and got.sum() >= 0.98 * counts.sum()
    assert all(found[1500 + i]["n_links"] == 0 and found[1500 + i]["component_id"] == 1500 + i for i in range(len(odd)))
    assert near_vectors.near_duplicate_links(table.limit(0)).count() == 0


def test_near_vectors_over_many_lists(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LIST_ROWS", 20)  # 600 lists
    monkeypatch.setattr(near_vectors, "SAMPLE_ROWS", 3000)
    draw = np.random.default_rng(4)
    first, noise = draw.normal(size=(2, 6000, 16))
    rows = np.vstack([first, first + 0.4 * noise])  # evenly spread; the second half lies beside the first
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = near_vectors.near_duplicate_links(table).select("vec_id", "n_links").toPandas().set_index("vec_id")["n_links"]
    counts = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = found.sort_index().to_numpy()
    assert (got <= counts).all() and got.sum() >= 0.98 * counts.sum() > 5000
