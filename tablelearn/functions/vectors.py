"""Column expressions over numeric columns and ``array<double>`` vectors.

Everything here is a plain Catalyst expression, so it runs inside
whole-stage code generation where possible and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def finite(c: Column | str) -> Column:
    """True when the value is non-null, not NaN and not infinite (never null)."""
    c = F.col(c) if isinstance(c, str) else c
    # NaN sorts above every number in Spark, so NaN < inf is false.
    return F.coalesce(F.abs(c) < F.lit(INF), F.lit(False))


def all_finite(cols: Sequence[str]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & finite(c)
    return out


def valid_vector(c: Column | str, dim: int) -> Column:
    """True for a non-null array of exactly ``dim`` finite values."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        c.isNotNull() & (F.size(c) == dim) & F.forall(c, lambda x: F.abs(x) < F.lit(INF)),
        F.lit(False),
    )


def columns_to_array(cols: Sequence[str]) -> Column:
    """Build the feature vector by column name, in the given order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def elements(c: Column | str, dim: int) -> list[Column]:
    c = F.col(c) if isinstance(c, str) else c
    return [c.getItem(i) for i in range(dim)]


def affine(xs: Sequence[Column], weights: Sequence[float], bias: float = 0.0) -> Column:
    """bias + sum_j weights[j] * xs[j] with literal coefficients (unrolled)."""
    out = F.lit(float(bias))
    for x, w in zip(xs, weights):
        out = out + F.lit(float(w)) * x
    return out


def matvec(xs: Sequence[Column], matrix, offset: Sequence[float] | None = None) -> Column:
    """Array of (x - offset) . matrix[:, c] for each output column c (unrolled).

    ``matrix`` is a d x k nested sequence; the result has k elements.
    """
    d = len(xs)
    k = len(matrix[0]) if d else 0
    centred = xs if offset is None else [x - F.lit(float(o)) for x, o in zip(xs, offset)]
    outs = []
    for c in range(k):
        acc = F.lit(0.0)
        for j in range(d):
            w = float(matrix[j][c])
            if w != 0.0:
                acc = acc + F.lit(w) * centred[j]
        outs.append(acc)
    return F.array(*outs)


def squared_distance_literal(xs: Sequence[Column], point: Sequence[float]) -> Column:
    acc = F.lit(0.0)
    for x, p in zip(xs, point):
        diff = x - F.lit(float(p))
        acc = acc + diff * diff
    return acc


def norm(xs: Sequence[Column]) -> Column:
    acc = F.lit(0.0)
    for x in xs:
        acc = acc + x * x
    return F.sqrt(acc)
