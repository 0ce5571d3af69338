"""Recipes: preparation steps that learn from training rows and are replayed on others."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import finite
from ..session import materialize
from ..sources.models import register
from .formula import FactorRidge

BINS = 256


def exact_medians(rows: DataFrame, columns: list[str]) -> dict[str, float]:
    """Median of the finite values of each column, the mean of the middle two for an even count.

    Each pass counts the values in equal parts of the range that still holds the
    middle and goes on with one of them, so no task gathers a column's values.
    A column without finite values is an error.
    """
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns]))
    values = materialize(rows.select(pairs).filter(finite("value")))
    found: dict[str, float] = {}
    ranges = {r["name"]: (r["low"], r["high"], 0, r["n"]) for r in values.groupBy("name").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("n")).collect()}
    if len(ranges) < len(columns):
        raise ValueError(f"no finite values in {sorted(set(columns) - set(ranges))}")
    while True:
        for name, (low, high, _, _) in ranges.items():
            if low == high:
                found[name] = low
        ranges = {name: r for name, r in ranges.items() if name not in found}
        if not ranges:
            return found
        place = F.lit(None).cast("int")
        for name, (low, high, _, _) in ranges.items():
            # Halves first: the width of the widest range is no finite number.
            part = (F.col("value") / 2 - low / 2) / (high / 2 - low / 2)
            inside = (F.col("name") == name) & F.col("value").between(low, high)
            place = F.when(inside, F.when(F.col("value") == high, BINS).otherwise(F.floor(part * BINS).cast("int"))).otherwise(place)
        counted = values.withColumn("bin", place).filter("bin IS NOT NULL").groupBy("name", "bin").agg(
            F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("n")
        )
        bins = sorted(counted.collect(), key=lambda r: (r["name"], r["low"]))
        for name, (_, _, below, n) in list(ranges.items()):
            middle = []
            for r in (r for r in bins if r["name"] == name):
                for rank in ((n - 1) // 2, n // 2):
                    if below <= rank < below + r["n"]:
                        middle.append((r, below))
                below += r["n"]
            (first, start), (second, _) = middle
            if first is second:
                ranges[name] = (first["low"], first["high"], start, n)
            else:
                found[name] = first["high"] / 2 + second["low"] / 2


def _impute(rows: DataFrame, columns: list[str]) -> dict:
    return {"medians": exact_medians(rows, columns)}


def _imputed(rows: DataFrame, medians: dict[str, float]) -> DataFrame:
    replaced = sum((F.when(finite(c), 0).otherwise(1) for c in medians), F.lit(0))
    filled = {c: F.when(finite(c), F.col(c)).otherwise(m) for c, m in medians.items()}
    return rows.withColumns({"n_imputed": replaced.cast("int"), **filled})


def _log(rows: DataFrame, columns: list[str]) -> dict:
    return {"columns": columns}


def _logged(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.withColumns({c: F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in columns})


def _scale(rows: DataFrame, columns: list[str]) -> dict:
    row = rows.agg(*[f(c) for c in columns for f in (F.avg, F.stddev_samp)]).first()
    return {"moments": {c: [row[2 * i], row[2 * i + 1] or 0.0] for i, c in enumerate(columns)}}


def _scaled(rows: DataFrame, moments: dict[str, list[float]]) -> DataFrame:
    return rows.withColumns({c: (F.col(c) - mean) / sd if sd else F.lit(0.0) for c, (mean, sd) in moments.items()})


def _common(rows: DataFrame, column: str, share: float) -> dict:
    """Levels that at least ``share`` of all rows have: at most 1/share of them."""
    least = math.ceil(share * rows.count())
    counts = rows.filter(F.col(column) != "").groupBy(column).agg(F.count("*").alias("n")).filter(F.col("n") >= max(least, 1))
    return {"column": column, "levels": sorted(r[column] for r in counts.collect())}


def _only_common(rows: DataFrame, column: str, levels: list[str]) -> DataFrame:
    return rows.withColumn(column, F.when(F.col(column).isin(levels), F.col(column)))


#: What each step learns from training rows, and how it changes any rows.
STEPS = {"impute_median": (_impute, _imputed), "log": (_log, _logged), "scale": (_scale, _scaled), "common_levels": (_common, _only_common)}


@dataclass(frozen=True)
class Recipe:
    """Fitted steps in order, each a name with what it learned."""

    steps: list[tuple[str, dict]]

    @classmethod
    def fit(cls, rows: DataFrame, steps: list[tuple[str, dict]]) -> "Recipe":
        """Let each step, a name of ``STEPS`` with its options, learn from the rows as the steps before it left them."""
        fitted = []
        for name, options in steps:
            learn, change = STEPS[name]
            fitted.append((name, learn(rows, **options)))
            rows = change(rows, **fitted[-1][1])
        return cls(fitted)

    def apply(self, rows: DataFrame) -> DataFrame:
        for name, learned in self.steps:
            rows = STEPS[name][1](rows, **learned)
        return rows


@register("recipe_ridge")
@dataclass
class RecipeRidge:
    """A recipe and the regression fitted on what it makes."""

    recipe: Recipe
    ridge: FactorRidge

    def predict(self, rows: DataFrame) -> DataFrame:
        return self.ridge.predict(self.recipe.apply(rows))

    def to_parts(self, spark: SparkSession):
        params, tables = self.ridge.to_parts(spark)
        return {"recipe": self.recipe.steps, "ridge": params}, tables

    @classmethod
    def from_parts(cls, spark: SparkSession, params: dict, tables: dict[str, DataFrame]):
        recipe = Recipe([(name, learned) for name, learned in params["recipe"]])
        return cls(recipe, FactorRidge.from_parts(spark, params["ridge"], tables))
