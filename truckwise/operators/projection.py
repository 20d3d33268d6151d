"""Standardisation and principal components of numeric columns.

Means and spreads are one aggregate pass.  The covariance matrix of the
standardised columns is computed by MLlib's distributed ``PCA`` fit; only the
p x p matrix reaches the driver (p is the number of columns), and the
component scores are plain column expressions, so scoring stays in generated
code.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """{column: (mean, population std)} from one aggregate; 2p numbers reach the driver."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def standardize(df: DataFrame, columns: Sequence[str], moments: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """z = (v - mean) / population std per column; a constant column becomes 0."""
    moments = column_moments(df, columns) if moments is None else moments
    scaled = {}
    for c in columns:
        m, s = moments[c]
        scaled[c] = F.lit(0.0) if not s or m is None else (F.col(c) - F.lit(float(m))) / F.lit(float(s))
    return df.select(*[scaled[c].alias(c) if c in scaled else F.col(c) for c in df.columns])


def fix_signs(components: np.ndarray) -> np.ndarray:
    """Flip each component (a column) so that its largest-magnitude element is positive."""
    comps = components.copy()
    for j in range(comps.shape[1]):
        i = int(np.argmax(np.abs(comps[:, j])))
        if comps[i, j] < 0:
            comps[:, j] = -comps[:, j]
    return comps


def principal_components(z: DataFrame, columns: Sequence[str], k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """(p x k components, k explained-variance ratios) of the covariance of the standardised columns."""
    if not 1 <= k <= len(columns):
        raise ValueError(f"k must lie between 1 and {len(columns)}")
    vec = VectorAssembler(inputCols=list(columns), outputCol="_z").transform(z.select(*columns))
    model = PCA(k=k, inputCol="_z", outputCol="_pc").fit(vec)
    comps = fix_signs(model.pc.toArray())
    return comps, np.array(model.explainedVariance.toArray())


def project(z: DataFrame, columns: Sequence[str], components: np.ndarray, keep: Sequence[str]) -> DataFrame:
    scores = []
    for j in range(components.shape[1]):
        expr = None
        for i, c in enumerate(columns):
            term = F.col(c) * F.lit(float(components[i, j]))
            expr = term if expr is None else expr + term
        scores.append(expr.alias(f"pc{j + 1}"))
    return z.select(*keep, *scores)
