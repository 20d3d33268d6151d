"""Small hand-made tables for the text operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with extra columns that clash with result names."""

    def build(rows):
        return spark.createDataFrame(
            [(i, t, None, "src", -1, "extra") for i, t in rows],
            "doc_id long, text string, lang string, source string, n_words long, kept string")

    return build
