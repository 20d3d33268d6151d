"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random

from truckwise.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(counts):
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    others = {w: [o for o in counts if near(w, o)] for w in counts}
    forms = {}
    for word, found in others.items():
        best = min(found, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 10 * counts[word]:
            forms[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, form, root, n, len(others[word]), counts.get(form)))
    return rows


def test_equals_every_pair(spark):
    random.seed(5)
    # Made-up words: variants of a few, many of them anagrams, a chain of forms, ties and very long ones.
    counts = {"mannschaft": 5000, "manschaft": 400, "manschafd": 20, "mznschafd": 2, "abcdefg": 30, "abcdefh": 30,
              "abcdefi": 3, "x" * 5000: 40, "x" * 4999: 4, "short": 99, "seldomly": 1, "übergröße": 10, "ubergröße": 2}
    for _ in range(600):
        word = list("relations")
        for _ in range(random.randint(0, 2)):
            at = random.randrange(len(word))
            word[at:at + random.randint(0, 1)] = random.choice(["", "e", "s", "q"])
        if random.random() < 0.3:
            random.shuffle(word)
        counts["".join(word)] = random.choice([1, 2, 3, 50, 700])
    words = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long")
    for part_words in (10, 20_000):
        found = spelling.spelling_variants(words, part_words).select("word", "form", "root", "n", "n_near", "form_n").collect()
        assert len(found) == len({r["word"] for r in found})
        assert {tuple(r) for r in found} == expected(counts)


def test_counts_words(documents):
    docs = documents([(1, "Größe GRÖSSE größe, a1b"), (1, "a_b"), (None, None), (2, ""), (3, "größe\n")])
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {
        ("größe", 3), ("grÖsse", 1), ("a", 2), ("b", 2)}
    assert spelling.document_spelling(documents([])).collect() == []
