"""Distance and kernel expressions between two ``array<double>`` columns.

For a known dimension the expressions are unrolled into flat arithmetic,
which whole-stage code generation compiles; the validity of both vectors is
checked by the caller (``valid_vector``), because ``zip_with`` would pad a
short vector with nulls and some aggregates skip nulls silently.

A distance whose formula divides by zero is null, never NaN.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: In place of a zero below a fraction whose upper part is zero too.
TINY = float(np.finfo(float).tiny)

# Metric names accepted by the neighbour searches, with their aliases.
METRIC_ALIASES = {
    "euclidean": "euclidean",
    "l2": "euclidean",
    "l1": "manhattan",
    "cityblock": "manhattan",
    "taxicab": "manhattan",
    "manhattan": "manhattan",
    "braycurtis": "braycurtis",
    "canberra": "canberra",
    "minkowski": "minkowski",
    "lp": "minkowski",
    "chebyshev": "chebyshev",
    "linf": "chebyshev",
    "jensenshannon": "jensenshannon",
    "cosine": "cosine",
    "correlation": "correlation",
}


def canonical_metric(name: str) -> str:
    try:
        return METRIC_ALIASES[name.lower()]
    except KeyError:
        raise ValueError(f"unknown metric {name!r}") from None


def _items(a: Column, b: Column, dim: int):
    return [(F.get(a, i), F.get(b, i)) for i in range(dim)]


def _sum(terms) -> Column:
    out = None
    for t in terms:
        out = t if out is None else out + t
    return out if out is not None else F.lit(0.0)


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def squared_euclidean(a: Column, b: Column, dim: int) -> Column:
    return _sum((x - y) * (x - y) for x, y in _items(a, b, dim))


def dot(a: Column, b: Column, dim: int) -> Column:
    return _sum(x * y for x, y in _items(a, b, dim))


def _centred(v: Column, dim: int) -> list[Column]:
    mean = _sum(F.get(v, i) for i in range(dim)) / F.lit(float(dim))
    return [F.get(v, i) - mean for i in range(dim)]


def distance(metric: str, a: Column, b: Column, dim: int, p: float = 2.0) -> Column:
    """Distance between vectors ``a`` and ``b`` under a named metric."""
    m = canonical_metric(metric)
    pairs = _items(a, b, dim)
    if m == "euclidean":
        return F.sqrt(squared_euclidean(a, b, dim))
    if m == "manhattan":
        return _sum(F.abs(x - y) for x, y in pairs)
    if m == "chebyshev":
        return F.greatest(*[F.abs(x - y) for x, y in pairs]) if dim > 1 else F.abs(pairs[0][0] - pairs[0][1])
    if m == "minkowski":
        if p == 2.0:
            return F.sqrt(squared_euclidean(a, b, dim))
        return F.pow(_sum(F.pow(F.abs(x - y), F.lit(p)) for x, y in pairs), F.lit(1.0 / p))
    if m == "braycurtis":
        return _safe_div(_sum(F.abs(x - y) for x, y in pairs), _sum(F.abs(x + y) for x, y in pairs))
    if m == "canberra":
        return _sum(
            F.coalesce(_safe_div(F.abs(x - y), F.abs(x) + F.abs(y)), F.lit(0.0)) for x, y in pairs
        )
    if m == "cosine":
        den = F.sqrt(dot(a, a, dim)) * F.sqrt(dot(b, b, dim))
        return F.lit(1.0) - _safe_div(dot(a, b, dim), den)
    if m == "correlation":
        ca, cb = _centred(a, dim), _centred(b, dim)
        num = _sum(x * y for x, y in zip(ca, cb))
        den = F.sqrt(_sum(x * x for x in ca)) * F.sqrt(_sum(y * y for y in cb))
        return F.lit(1.0) - _safe_div(num, den)
    if m == "jensenshannon":
        sa = _sum(F.abs(x) for x, _ in pairs)
        sb = _sum(F.abs(y) for _, y in pairs)
        terms = []
        for x, y in pairs:
            px = _safe_div(F.abs(x), sa)
            qy = _safe_div(F.abs(y), sb)
            mid = px + qy
            terms.append(
                F.when(px > 0, px * F.log(F.lit(2.0) * px / mid)).otherwise(F.lit(0.0))
                + F.when(qy > 0, qy * F.log(F.lit(2.0) * qy / mid)).otherwise(F.lit(0.0))
            )
        inner = _sum(terms) / F.lit(2.0)
        return F.when((sa != 0) & (sb != 0), F.sqrt(F.greatest(F.lit(0.0), inner)))
    raise ValueError(metric)


def distance_values(metric: str, a, b, p: float = 2.0) -> np.ndarray:
    """As ``distance``, of NumPy vectors given by coordinate; undefined distances are not-a-number.

    Coordinates broadcast, so columns against rows give the distances of all pairs.
    """
    m = canonical_metric(metric)
    pairs = list(zip(a, b))
    if m == "euclidean" or (m == "minkowski" and p == 2.0):
        return np.sqrt(sum((x - y) ** 2 for x, y in pairs))
    if m == "manhattan":
        return sum(np.abs(x - y) for x, y in pairs)
    if m == "chebyshev":
        return reduce(np.maximum, (np.abs(x - y) for x, y in pairs))
    if m == "minkowski":
        if p == 3.0:  # much faster than a general power
            return np.cbrt(sum(np.abs((x - y) * (x - y) * (x - y)) for x, y in pairs))
        return sum(np.abs(x - y) ** p for x, y in pairs) ** (1.0 / p)
    if m == "braycurtis":
        below = sum(np.abs(x + y) for x, y in pairs)
        return sum(np.abs(x - y) for x, y in pairs) / np.where(below != 0, below, np.nan)
    if m == "canberra":
        return sum(np.abs(x - y) / np.maximum(np.abs(x) + np.abs(y), TINY) for x, y in pairs)
    if m == "correlation":
        a, b = ([x - sum(v) / float(len(v)) for x in v] for v in (a, b))
        pairs = list(zip(a, b))
    if m in ("cosine", "correlation"):
        below = np.sqrt(sum(x * x for x in a)) * np.sqrt(sum(y * y for y in b))
        return 1.0 - sum(x * y for x, y in pairs) / np.where(below != 0, below, np.nan)
    raise ValueError(metric)


def kernel(name: str, a: Column, b: Column, dim: int, gamma: float | None = None,
           coef0: float = 0.0, degree: float = 3.0) -> Column:
    """Support-vector kernels: linear, polynomial, rbf and tanh."""
    g = 1.0 / dim if gamma is None else gamma
    if name == "linear":
        return dot(a, b, dim)
    if name == "polynomial":
        return F.pow(F.lit(g) * dot(a, b, dim) + F.lit(coef0), F.lit(float(degree)))
    if name == "rbf":
        return F.exp(F.lit(-g) * squared_euclidean(a, b, dim))
    if name == "tanh":
        return F.tanh(F.lit(g) * dot(a, b, dim) + F.lit(coef0))
    raise ValueError(f"unknown kernel {name!r}")


def euclidean_lower_bound_factor(metric: str, dim: int, p: float = 2.0) -> float:
    """Constant c with metric(x, y) >= c * euclidean(x, y) for Lp-type metrics."""
    m = canonical_metric(metric)
    if m in ("euclidean", "manhattan"):
        return 1.0
    if m == "chebyshev":
        return 1.0 / math.sqrt(dim)
    if m == "minkowski":
        return 1.0 if p <= 2.0 else dim ** (1.0 / p - 0.5)
    raise ValueError(m)
