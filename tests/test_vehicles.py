"""The prepared truck table equals the same rules worked out with pandas."""

from __future__ import annotations

import pandas as pd
import pytest

import compare as C
from truckwise.plans import vehicles as V

TRUCKS_SQL = """
WITH latest AS (SELECT * FROM air_readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1),
r AS (SELECT vehicle_id, count(*)::DOUBLE AS readings FROM latest GROUP BY ALL),
e AS (SELECT vehicle_id, count(*)::DOUBLE AS entries, sum(amount)::DOUBLE AS total_cost,
             (sum(amount) FILTER (lower(trim(system)) = 'air'))::DOUBLE AS air_cost
      FROM (SELECT * FROM repair_ledger QUALIFY row_number() OVER (PARTITION BY entry_id) = 1) GROUP BY ALL)
SELECT vehicle_id, year(commissioned_at)::DOUBLE AS commissioned, readings, entries, total_cost, air_cost,
       fleet_code, model, status
FROM vehicles LEFT JOIN r USING (vehicle_id) LEFT JOIN e USING (vehicle_id)"""


def _prepared(trucks: pd.DataFrame) -> dict:
    numeric = trucks[V.COLUMNS[:5]]
    r = numeric.corr(method="spearman")
    pairs = [(abs(r.iloc[a, b]), -a, -b) for a in range(5) for b in range(a + 1, 5) if abs(r.iloc[a, b]) >= 0.7]
    gone = set()
    for _, a, b in sorted(pairs, reverse=True):
        a, b = numeric.columns[-a], numeric.columns[-b]
        if not gone & {a, b}:
            gone.add(b if numeric[a].var() >= numeric[b].var() else a)
    out = {}
    for c in V.COLUMNS:
        if c in gone:
            continue
        if c in numeric:
            fill = numeric[c].mean() if abs(numeric[c].skew()) < 0.5 else numeric[c].median()
        else:
            counts = trucks[c].value_counts()
            fill = counts.index[0] if counts.iloc[0] / counts.sum() > 0.5 else "Missing"
        out |= {(v, c): x for v, x in zip(trucks["vehicle_id"], trucks[c].fillna(fill))}
    return out


def test_equals_pandas(spark, sf001):
    want = _prepared(C.duck(sf001).execute(TRUCKS_SQL).fetchdf())
    rows = V.prepare_vehicles(spark, sf001).collect()
    got = {(r["vehicle_id"], r["feature"]): r["value_text"] if r["value_num"] is None else r["value_num"] for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for cell, value in want.items():
        assert got[cell] == (value if isinstance(value, str) else pytest.approx(value, rel=1e-9)), cell
