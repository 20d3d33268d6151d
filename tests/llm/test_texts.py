"""Mixing, private terms, chat formatting, toxicity and page text on small made-up rows."""

from __future__ import annotations

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from truckwise.llm import chat, html_text, mixing, privacy, toxicity


def test_targets_share_excess():
    targets = mixing.source_targets({"a": 100, "b": 100, "c": 10, None: 100})
    assert targets["c"] == 30
    assert targets["b"] == pytest.approx(2 * targets["a"]) and targets[None] == pytest.approx(targets["a"])
    assert sum(targets.values()) == pytest.approx(310)


@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 4)), min_size=1, max_size=6, unique_by=lambda x: x[0]),
       st.integers(0, 150))
def test_subset_sum_is_the_closest(items, budget):
    lengths, counts = zip(*items)
    taken = mixing.closest_subset(list(lengths), list(counts), budget)
    sums = {0}
    for length, count in items:
        sums = {s + length * n for s in sums for n in range(count + 1)}
    assert all(taken.get(length, 0) <= count for length, count in items)
    assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= budget)


@pytest.mark.parametrize("lengths, budget, words", [
    ([25_000, 30_000], 40_000, 30_000), ([60_000, 100_000], 110_000, 100_000), ([10, 90_000, 95_000], 100_000, 95_010),
    ([15_000, 18_000, 70_000], 90_000, 88_000), ([50_000, 60_000], 40_000, 0)])
def test_long_documents_fill_the_budget(lengths, budget, words):
    taken = mixing.plan_lengths(lengths, [1] * len(lengths), budget)
    assert max(taken) <= 1 and sum(length * n for length, n in zip(lengths, taken)) == words


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), "ab"[i % 2] if i % 5 else None) for i in range(300)] + [(300, None, "a"), (301, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows) and max(r["copies"] for r in found) <= 3
    taken = {}
    for r in found:
        key = rows[r["doc_id"]][2], r["target"]
        taken[key] = taken.get(key, 0) + r["size"] * r["copies"]
    assert len(taken) == 4 and all(abs(target - words) <= 1 for (_, target), words in taken.items())
    assert sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(tuple, found))
    assert mixing.take_mix(docs).count() == sum(r["copies"] for r in found)
    assert mixing.take_mix(docs.limit(0)).count() == 0


# Addresses and numbers below are made up for the test.
@given(st.text(alphabet="a1.@- +(5", max_size=40))
def test_addresses_as_the_plain_pattern(text):
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert list(privacy.emails(text)) == [m.span() for m in plain.finditer(text)]


def test_word_that_gives_a_value_away(documents):
    said = [f"note {i} the driver Quillfeather at q@example.org called about item {i * 7}" for i in range(6)]
    rows = [*enumerate(said), (6, "Quillfeather was here"), (7, None), (8, "the driver called"), (8, "the driver called")]
    rows += [(100 + i, f"the driver called at noon about the note on item {i}") for i in range(60)]
    found = {r["doc_id"]: r for r in privacy.sanitise(documents(rows)).collect()}
    assert found[0]["sanitised"] == "note 0 the driver [term] at [email] called about item 0"
    assert found[6]["sanitised"] == "[term] was here"
    assert found[7]["sanitised"] == "" and found[8]["spans"] == []
    assert privacy.sanitise(documents([])).count() == 0


# People, addresses and numbers below are made up for the test.
def test_word_beside_several_values_of_one_person(documents):
    rows = [(0, "write to Quillfeather at q@example.org about the note"), (1, "the phone of Quillfeather is +49 30 5550 1234 at noon"),
            (2, "Quillfeather paid with 4111 1111 1111 1111 for the item"), (3, "a word with Quillfeather about the item")]
    # One text with three values, and copies of it, are one surrounding.
    rows += [(10 + i, "Plumbersby mail p@example.org phone +49 30 5550 9876 or p2@example.org") for i in range(3)]
    rows += [(20 + i, f"write to the mail a{i}@example.org about the note at noon") for i in range(30)]
    rows += [(100 + i, f"a word with the phone paid for the item is about {i}") for i in range(60)]
    found = {r["doc_id"]: r["sanitised"] for r in privacy.sanitise(documents(rows)).collect()}
    assert found[0] == "write to [term] at [email] about the note"
    assert found[1] == "the phone of [term] is [phone] at noon"
    assert found[2] == "[term] paid with [card] for the item"
    assert found[3] == "a word with [term] about the item"
    assert found[10] == "Plumbersby mail [email] phone [phone] or [email]"
    assert found[20] == "write to the mail [email] about the note at noon"


# Chat turns made up for the test.
@given(st.lists(st.sampled_from(["<|im_end|>", "<|im_start|>", "\\", "</s>", "[INST]", "<", "\n", "ok"]), max_size=8))
def test_turns_parse_back(parts):
    text = "".join(parts)
    assert [t[:2] for t in chat.parse(chat.format_turn("user", text) * 2)] == [("user", text)] * 2


def test_conversations(spark):
    rows = [(2, 1, "assistant", "b<|im_end|>"), (2, 0, "user", "a"), (2, 3, "assistant", "ü"), (3, 0, None, None), (3, 0, None, None)]
    found = {r["conv_id"]: r for r in chat.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (found[2]["n_turns"], found[2]["loss_chars"], found[3]["n_turns"], found[3]["loss_chars"]) == (3, 12, 2, 0)


def test_toxic_words_are_learned(spark):
    rows = [(i, f"the engine runs well on road {i}" + (" you vile rotter" if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(400)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert model.probability("what a rotter runs the engine") > 0.5 > model.probability("the engine runs")
    assert model.probability("") < 0.5
    (score, first, end), = model.segments("the engine of a vile rotter on the road")[0]
    assert (first, end) == (4, 6) and score > 0
    scored = toxicity.score_documents(spark.createDataFrame([(1, None)], "doc_id long, text string"), model)
    assert 0 <= scored.first()["probability"] < 0.5


def test_page_text():
    page = ("<html><body><nav><a href=/>home</a></nav><article><h1>Brakes &amp; air</h1><p>Check  the\npressure<br>daily."
            "<p>Drain the <b>tank</b>.</article><div class=comments><p>so true</p></div><footer>contact</footer>")
    assert html_text.main_text(page) == "Brakes & air\nCheck the pressure daily.\nDrain the tank."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<script>x</script>") == ""


@pytest.mark.parametrize("start", ["<body>", "<body class=page>", "", "<img src=a.png>"])
def test_page_text_without_the_end_of_the_head(start):
    head = "<html><head><meta charset=utf-8><title>site</title><style>p {}</style><script>x</script>\n"
    body = f"{start}<article><h1>Brakes</h1><p>Check the pressure daily.</article><footer>contact</footer>"
    assert html_text.main_text(head + body) == html_text.main_text(f"{head}</head>{body}") == "Brakes\nCheck the pressure daily."


def test_text_ends_the_head():
    assert html_text.main_text("<head><title>site</title>Check the pressure daily.") == "Check the pressure daily."
