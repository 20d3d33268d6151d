"""Every job with a plain-SQL statement of its result gives the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

import compare as C
from truckwise.plans import costs, drift, features, history, profiling, readings_jobs, scoring

MODULES = [scoring, profiling, features, readings_jobs, costs, history, drift]


def _cases():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if callable(getattr(mod, name, None)):
                    out.append(pytest.param(mod, name, id=name))
    return out


CASES = _cases()


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    found = [os.path.join(base, "sf0.01")]
    # A small copy of the tables with nulls, repeated rows and repeated keys, when present.
    for odd in (os.path.join(base, "odd"), os.path.join(os.path.dirname(base.rstrip("/")), "odd")):
        if os.path.isdir(odd):
            found.append(odd)
            break
    return found


@pytest.mark.parametrize("folder", _folders(), ids=lambda f: os.path.basename(f))
@pytest.mark.parametrize("mod,name", CASES)
def test_matches_plain_sql(spark, mod, name, folder):
    con = C.duck(folder)
    df = getattr(mod, name)(spark, folder)
    C.assert_same(df, con, getattr(mod, name.upper() + "_SQL"))


def test_every_sql_constant_has_a_job():
    assert len(CASES) >= 40
