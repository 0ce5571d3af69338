"""Moments pass: count, means and centred cross-products of numeric columns.

All O(n * d^2) work of the linear models, PCA and truncated SVD happens in
two aggregation passes that stay inside the JVM (partial aggregation on
every executor, then a tiny merge):

1. counts, means and validity counts per column (this pass also validates
   the training table, so a bad table is refused before any fitting);
2. sums of products of the columns *centred by the global means*, optionally
   per group. Centring first keeps precision when a column sits far from 0
   (a predictor near 10^6 with a spread of a few units loses every digit in
   raw sums of squares).

Only d + d^2 numbers per group reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import finite


@dataclass
class Moments:
    """n, column means and the centred cross-product matrix (sum, not mean)."""

    n: int
    mean: np.ndarray
    m2: np.ndarray

    def merge(self, other: "Moments") -> "Moments":
        """Chan, Golub and LeVeque's pairwise update."""
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        m2 = self.m2 + other.m2 + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(n, mean, m2)

    @property
    def cov(self) -> np.ndarray:
        return self.m2 / (self.n - 1)


class InvalidTrainingTable(ValueError):
    pass


def _validate_pass(df: DataFrame, cols: Sequence[str]):
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols):
        aggs.append(F.avg(F.col(c)).alias(f"m{i}"))
        aggs.append(F.count_if(~finite(c)).alias(f"bad{i}"))
    row = df.agg(*aggs).first()
    bad = {c: row[f"bad{i}"] for i, c in enumerate(cols) if row[f"bad{i}"]}
    if bad:
        raise InvalidTrainingTable(f"null, NaN or infinite values in {bad}")
    n = int(row["n"])
    mean = np.array([row[f"m{i}"] if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))])
    return n, mean


def moments(df: DataFrame, cols: Sequence[str], min_rows: int = 1) -> Moments:
    """Moments of the given columns over all rows of ``df``."""
    out = grouped_moments(df, cols, None, min_rows=min_rows)
    return out.get(None, Moments(0, np.zeros(len(cols)), np.zeros((len(cols), len(cols)))))


def grouped_moments(
    df: DataFrame, cols: Sequence[str], group_col: str | None, min_rows: int = 1
) -> dict:
    """Moments per value of ``group_col`` (one job for all groups)."""
    cols = list(cols)
    d = len(cols)
    sel = cols + ([group_col] if group_col else [])
    df = df.select(*sel)
    n, mean = _validate_pass(df, cols)
    if n < min_rows:
        raise InvalidTrainingTable(f"{n} rows; at least {min_rows} are needed")
    centred = [F.col(c) - F.lit(float(m)) for c, m in zip(cols, mean)]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(d):
        aggs.append(F.sum(centred[i]).alias(f"s{i}"))
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(centred[i] * centred[j]).alias(f"p{i}_{j}"))
    grouped = df.groupBy(group_col) if group_col else df.groupBy()
    rows = grouped.agg(*aggs).collect()
    out = {}
    for r in rows:
        ng = int(r["n"])
        s1 = np.array([r[f"s{i}"] for i in range(d)], dtype=float)
        p = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                p[i, j] = p[j, i] = r[f"p{i}_{j}"]
        delta = s1 / ng
        m2 = p - ng * np.outer(delta, delta)
        out[r[group_col] if group_col else None] = Moments(ng, mean + delta, m2)
    return out


def merge_all(parts) -> Moments:
    it = iter(parts)
    acc = next(it)
    for m in it:
        acc = acc.merge(m)
    return acc
