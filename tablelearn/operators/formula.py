"""Ridge regression by a formula with a categorical predictor of any number of levels.

An indicator column per level would make the normal equations as wide as the
levels are many. But the indicators' block is diagonal, so each level's estimate
follows from the other terms and the level's own sums. Put into the equations,
these leave a system of the numeric terms alone. Only that one is solved on the
driver; levels stay in a table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ..session import materialize
from ..sources.models import register


@dataclass(frozen=True)
class Formula:
    """``response ~ term + term``: numeric columns, and at most one text column as factor."""

    response: str
    numeric: tuple[str, ...]
    factor: str | None

    @classmethod
    def parse(cls, text: str, rows: DataFrame) -> "Formula":
        """Read a formula for the columns of ``rows``; ``.`` stands for all columns not named otherwise."""
        response, tilde, right = (part.strip() for part in text.partition("~"))
        named = [term.strip() for term in right.split("+")]
        if not tilde or not response or not all(named):
            raise ValueError(f"not a formula of the form 'y ~ a + b': {text!r}")
        rest = [c for c in rows.columns if c != response and c not in named]
        terms = list(dict.fromkeys(c for term in named for c in (rest if term == "." else [term])))
        types = {field.name: field.dataType for field in rows.schema.fields}
        unknown = [c for c in [response, *terms] if c not in types]
        if unknown:
            raise ValueError(f"no such columns: {unknown}")
        numeric = tuple(c for c in terms if isinstance(types[c], NumericType))
        factors = [c for c in terms if isinstance(types[c], StringType)]
        if response in terms or len(numeric) + len(factors) < len(terms) or len(factors) > 1:
            raise ValueError("terms must be numeric columns other than the response, and at most one text column")
        return cls(response, numeric, factors[0] if factors else None)


@register("factor_ridge")
@dataclass
class FactorRidge:
    """y = intercept + coef·x + the estimate of the row's level; 0 for a level not in ``levels``.

    ``levels`` holds level, estimate and n_rows.
    """

    numeric: tuple[str, ...]
    coef: tuple[float, ...]
    intercept: float
    n_rows: int
    factor: str
    levels: DataFrame

    def predict(self, rows: DataFrame, out: str = "pred") -> DataFrame:
        """``rows`` with the prediction; null where a numeric predictor is null."""
        levels = self.levels.select(F.col("level").alias("_level"), F.col("estimate").alias("_estimate"))
        line = sum((F.col(c) * w for c, w in zip(self.numeric, self.coef)), F.lit(self.intercept))
        joined = rows.join(levels, F.col(self.factor) == F.col("_level"), "left")
        return joined.withColumn(out, line + F.coalesce("_estimate", F.lit(0.0))).drop("_level", "_estimate")

    def to_parts(self, spark: SparkSession):
        params = {"numeric": self.numeric, "coef": self.coef, "intercept": self.intercept, "n_rows": self.n_rows, "factor": self.factor}
        return params, {"levels": self.levels}

    @classmethod
    def from_parts(cls, spark: SparkSession, params: dict, tables: dict[str, DataFrame]):
        sequences = {name: tuple(params[name]) for name in ("numeric", "coef")}
        return cls(**params | sequences, levels=tables["levels"])


def fit_factor_ridge(rows: DataFrame, numeric: tuple[str, ...], factor: str, target: str, alpha: float = 1.0) -> FactorRidge:
    """Minimise the squared error plus ``alpha`` times all squared estimates but the intercept.

    Rows with a null ``factor`` belong to no level: they are what the levels are
    measured against. Predictors and target must be finite.
    """
    means = rows.agg(F.count("*"), *[F.avg(c) for c in (*numeric, target)]).first()
    n, centre = means[0], np.array(means[1:], float)
    if not n or not np.isfinite(centre).all():
        raise ValueError("no rows to fit on, or values that are null, NaN or infinite")
    *x, y = (F.col(c) - float(m) for c, m in zip((*numeric, target), centre))
    terms = [F.lit(1.0), *x]
    size = len(terms)

    def sums(columns: list[Column], frame: DataFrame) -> np.ndarray:
        return np.array([value or 0.0 for value in frame.agg(*[F.sum(c) for c in columns]).first()], float)

    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    whole = sums([terms[i] * terms[j] for i, j in pairs] + [t * y for t in terms], rows)
    by_level = rows.filter(F.col(factor).isNotNull()).groupBy(F.col(factor).alias("level"))
    by_level = materialize(by_level.agg(F.count("*").alias("n_rows"), *[F.sum(t).alias(f"u{i}") for i, t in enumerate(terms)], F.sum(y).alias("s")))
    weight = 1 / (F.col("n_rows") + alpha)
    taken = [F.col(f"u{i}") * F.col(f"u{j}") * weight for i, j in pairs] + [F.col(f"u{i}") * F.col("s") * weight for i in range(size)]
    left = whole - sums(taken, by_level)
    system = np.zeros((size, size))
    for (i, j), value in zip(pairs, left):
        system[i, j] = system[j, i] = value
    system[np.arange(1, size), np.arange(1, size)] += alpha
    solution = np.linalg.lstsq(system, left[len(pairs) :], rcond=None)[0]
    explained = sum(F.col(f"u{i}") * float(w) for i, w in enumerate(solution))
    levels = by_level.select("level", ((F.col("s") - explained) * weight).alias("estimate"), "n_rows")
    coef = solution[1:]
    intercept = float(centre[-1] + solution[0] - centre[:-1] @ coef)
    return FactorRidge(tuple(numeric), tuple(map(float, coef)), intercept, n, factor, levels)
