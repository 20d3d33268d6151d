"""Quality measurements against plain Python, policies and ablations by hand."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from truckwise.llm import quality

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def ledger_rows(documents, texts):
    found = quality.quality_ledger(documents(list(enumerate(texts)))).collect()
    return {row["doc_id"]: tuple(row[m] for m in MEASURES) for row in found}


def test_odd_texts(documents):
    texts = [None, "", " \n\t", "one", "a b c d e a b c d e", "x " * 5000, "ü ü <b>|\r\nü ü", "a\na\n\na\n",
             "word" * 20000]
    assert ledger_rows(documents, texts) == {i: measured(t) for i, t in enumerate(texts)}


def test_random_texts(documents):
    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.text(alphabet="ab \n#\t", max_size=60), min_size=20, max_size=40))
    def check(texts):
        assert ledger_rows(documents, texts) == {i: measured(t) for i, t in enumerate(texts)}

    check()


def test_empty_table(documents):
    assert quality.apply_policy(quality.quality_ledger(documents([]))).count() == 0


def test_keep_good_returns_rows_as_they_came(documents):
    good = "The depot sent nine trucks north before the first snow fell on the pass."
    docs = documents([(1, good), (1, good), (2, "short"), (3, "## " * 30), (None, good), (4, None)])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "1", "None"]
    assert {r["kept"] for r in kept.collect()} == {"extra"}


def test_ablation_counts(documents):
    ledger = quality.quality_ledger(documents([(1, "short"), (2, "## " * 30), (3, "short #"), (4, None)]))
    found = {(r["policy"], r["rule"]): (r["rejected"], r["rejected_alone"]) for r in quality.ablation(ledger).collect()}
    assert found["base", "few_words"] == (3, 3)
    assert found["corpus", "few_words"] == (3, 2)
    assert found["corpus", "symbols"] == (2, 0)
    assert found["corpus", "long_words"] == (0, 0)
