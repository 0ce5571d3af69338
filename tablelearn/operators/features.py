"""Feature layouts: build model inputs from named columns.

A model stores its feature layout (ordered predictor names, fitted encoders
and scalers, label levels). Scoring replays it by column *name*, so new rows
may arrive with columns in another order or with extra columns; a missing
predictor is an analysis error before any row is read.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import all_finite, columns_to_array


@dataclass(frozen=True)
class FeatureLayout:
    """Ordered numeric predictors read by name."""

    columns: tuple[str, ...]

    def require(self, df: DataFrame) -> None:
        missing = [c for c in self.columns if c not in df.columns]
        if missing:
            raise ValueError(f"missing predictor columns: {missing}")

    def valid(self) -> Column:
        return all_finite(self.columns)

    def vector(self) -> Column:
        """The predictor array, null when any value is null, NaN or infinite."""
        return F.when(self.valid(), columns_to_array(self.columns))

    def replay(self, df: DataFrame, id_col: str) -> DataFrame:
        self.require(df)
        return df.select(id_col, self.vector().alias("x"), self.valid().alias("valid"))


def formula_design(
    df: DataFrame, numeric: Sequence[str], factor: str, levels: Sequence[str]
) -> Column:
    """Design vector: numeric terms, then one indicator per level but the first.

    This is treatment coding with the first declared level as reference, the
    expansion of ``y ~ a + b + factor``; declared levels without rows still
    get a column.
    """
    parts = [F.col(c).cast("double") for c in numeric]
    parts += [(F.col(factor) == F.lit(lv)).cast("double") for lv in levels[1:]]
    return F.array(*parts)


@dataclass(frozen=True)
class Standardizer:
    """Centre by the mean and divide by the sample standard deviation."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    sds: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardizer":
        aggs = []
        for c in columns:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        means = tuple(float(row[f"m_{c}"]) for c in columns)
        sds = tuple(float(row[f"s_{c}"]) for c in columns)
        if any(s == 0.0 for s in sds):
            raise ValueError("a predictor is constant over the training rows")
        return cls(tuple(columns), means, sds)

    def scaled(self) -> list[Column]:
        return [
            (F.col(c) - F.lit(m)) / F.lit(s) for c, m, s in zip(self.columns, self.means, self.sds)
        ]

    def vector(self) -> Column:
        return F.when(all_finite(self.columns), F.array(*self.scaled()))

    def to_dict(self) -> dict:
        return {"columns": list(self.columns), "means": list(self.means), "sds": list(self.sds)}

    @classmethod
    def from_dict(cls, d: dict) -> "Standardizer":
        return cls(tuple(d["columns"]), tuple(d["means"]), tuple(d["sds"]))
