"""The Merkle manifest against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from truckwise.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def expected(rows):
    """(doc_id, leaf) -> subroot, root, sibling digests from leaf to root."""
    by_lang = {}
    for doc_id, lang, text in rows:
        by_lang.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, "src", lang, 3, text)))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([d for _, _, d in sorted(by_lang[lang])]) for lang in langs}
    top = tree([trees[lang][-1][0] for lang in langs])
    found = []
    for number, lang in enumerate(langs):
        for place, (known, doc_id, own) in enumerate(sorted(by_lang[lang])):
            siblings = []
            for levels, at in ((trees[lang], place), (top, number)):
                for level in levels[:-1]:
                    siblings += level[at ^ 1:(at ^ 1) + 1]
                    at //= 2
            found.append((doc_id if known else None, own, trees[lang][-1][0], top[-1][0], "".join(siblings)))
    return sorted(found, key=str)


def signed(spark, rows, block):
    docs = spark.createDataFrame([(i, t, lang, "src", 3, 1.5) for i, lang, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, proof double")
    leaves = docs.select("doc_id", "lang", manifest.leaf_digest().alias("leaf"),
                         manifest.leaf_digest(["doc_id", "source", "lang", F.col("n_chars") + 1, "text"]).alias("changed"))
    return manifest.sign(leaves, block).select(
        "doc_id", "leaf", "subroot", "root", manifest.siblings().alias("siblings"),
        manifest.folded("leaf").alias("same"), manifest.folded("changed").alias("other")).collect()


def test_equals_plain_trees(spark):
    rows = [(i, ["en", "de", "Ünique", None][min(i % 7, 3)], f"text {i}") for i in range(75)]
    # Rows without a key or text, rows of one key, and a language with a single document.
    rows += [(None, "en", "a"), (None, "en", None), (3, "en", ""), (3, "en", ""), (900, "zz", "only")]
    for block in (4, 4096):
        found = signed(spark, rows, block)
        assert sorted([tuple(r)[:5] for r in found], key=str) == expected(rows)
        assert all(r["same"] == r["root"] != r["other"] for r in found)


def test_one_document_and_none(spark):
    one, = signed(spark, [(5, None, "x")], 4096)
    assert one["leaf"] == one["subroot"] == one["root"] == one["same"] and one["siblings"] == ""
    assert signed(spark, [], 4096) == []
