"""The scans over long texts and pages: results against their definition, and no quadratic time."""

from __future__ import annotations

import random
import time

import pytest

from truckwise.llm import toxicity
from truckwise.llm.html_text import Page


def _maximal(scores: list[float], start: int, end: int) -> list[tuple[int, int]]:
    """By definition: the segment of largest positive sum, then the same left and right of it."""
    best = max(((sum(scores[a:b]), a, b) for a in range(start, end) for b in range(a + 1, end + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    _, a, b = best
    return _maximal(scores, start, a) + [(a, b)] + _maximal(scores, b, end)


def test_segments_follow_their_definition():
    rng = random.Random(3)
    words = [f"w{chr(97 + i)}" for i in range(12)]
    for _ in range(300):
        known = {w: rng.uniform(0.1, 3) for w in words[:4]}  # a lexicon holds positive scores only
        model = toxicity.ToxicityModel(known)
        text = [rng.choice(words) for _ in range(rng.randrange(25))]
        scores = [toxicity.DRIFT if model.score(w) is None else model.score(w) for w in text]
        found, n = model.segments(" ".join(text))
        assert n == len(text)
        assert [(a, b) for _, a, b in found] == _maximal(scores, 0, n)
        assert [s for s, _, _ in found] == pytest.approx([sum(scores[a:b]) for _, a, b in found])


def test_a_rule_ends_a_block():
    assert [text for _, text, _ in Page("<div>one<hr>two<br>three</div>").blocks] == ["one", "two three"]


def test_long_inputs_take_linear_time():
    model = toxicity.ToxicityModel({"bad": 1.0})
    began = time.perf_counter()
    model.segments("bad " + "bad word word word word " * 60_000)
    Page("<div>x" * 40_000)
    assert time.perf_counter() - began < 20  # minutes when quadratic
