"""Regressions with the device model of each observation as predictor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.formula import FactorRidge, Formula, fit_factor_ridge
from ..operators.recipe import Recipe, RecipeRidge
from ..sources.levels import normalise_label
from ..sources.observations import ObservationStore
from ..sources.tables import FEATURES, read_table
from .common import fit_or_load, holdout_filter, regression_rows

INPUTS = ("observations", "observation_devices", "label_levels")
FORMULA = "target ~ f01 + f02 + f03 + f04 + f08 + device_model"
STEPS = [
    ("impute_median", {"columns": FEATURES}),
    ("log", {"columns": ["f06"]}),
    ("scale", {"columns": FEATURES}),
    ("common_levels", {"column": "device_model", "share": 0.01}),
]


def _with_device(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    devices = read_table(spark, folder, "observation_devices")
    model = normalise_label("device_model")
    devices = devices.select(F.col("obs_id").alias("_obs_id"), F.when(model != "", model).alias("device_model"))
    return rows.join(devices, F.col("obs_id") == F.col("_obs_id"), "left").drop("_obs_id")


def device_ridge_model(spark: SparkSession, folder: str) -> FactorRidge:
    def fit() -> FactorRidge:
        rows = _with_device(spark, folder, regression_rows(spark, folder)).filter(F.col("device_model").isNotNull())
        formula = Formula.parse(FORMULA, rows)
        first = rows.agg(F.min(formula.factor)).first()[0]
        others = rows.withColumn(formula.factor, F.when(F.col(formula.factor) != F.lit(first), F.col(formula.factor)))
        return fit_factor_ridge(others, formula.numeric, formula.factor, formula.response)

    return fit_or_load(spark, folder, "device_ridge", INPUTS, fit)


def device_ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge regression by a formula: estimates of intercept, predictors and every device model but the first."""
    model = device_ridge_model(spark, folder)
    terms = [("intercept", model.intercept, model.n_rows), *[(c, w, model.n_rows) for c, w in zip(model.numeric, model.coef)]]
    levels = model.levels.select(F.concat(F.lit(f"{model.factor}="), "level").alias("term"), "estimate", "n_rows")
    return spark.createDataFrame(terms, "term string, estimate double, n_rows bigint").union(levels)


def _complete_or_not(spark: SparkSession, folder: str, holdout: bool) -> DataFrame:
    """Latest deliveries with a target, also those whose predictors are missing or not finite."""
    rows = ObservationStore(spark, folder).state()
    usable = F.col("target").isNotNull() & (F.coalesce("weight", F.lit(0.0)) >= 0) & holdout_filter(holdout)
    return _with_device(spark, folder, rows.filter(usable))


def recipe_ridge_model(spark: SparkSession, folder: str) -> RecipeRidge:
    def fit() -> RecipeRidge:
        rows = _complete_or_not(spark, folder, holdout=False)
        recipe = Recipe.fit(rows, STEPS)
        return RecipeRidge(recipe, fit_factor_ridge(recipe.apply(rows), tuple(FEATURES), "device_model", "target"))

    return fit_or_load(spark, folder, "recipe_ridge", INPUTS, fit)


def recipe_ridge_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the target of held-out observations, incomplete ones included, with the saved recipe and model."""
    rows = _complete_or_not(spark, folder, holdout=True)
    return recipe_ridge_model(spark, folder).predict(rows).select("obs_id", "target", "pred", "n_imputed")
