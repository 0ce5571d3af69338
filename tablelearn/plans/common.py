"""Shared pieces of the ready-made jobs: model store and standard row sets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fingerprint, store_dir
from ..sources.models import is_saved, load_model, save_model
from ..sources.observations import ObservationStore
from ..sources.tables import table_path


def model_path(spark: SparkSession, folder: str, name: str, inputs: tuple[str, ...]) -> str:
    fp = fingerprint(spark, *[table_path(folder, t) for t in inputs])
    return f"{store_dir(spark)}/models/{fp}/{name}"


def fit_or_load(
    spark: SparkSession,
    folder: str,
    name: str,
    inputs: tuple[str, ...],
    fit: Callable[[], object],
):
    """Load the model saved for these inputs, fitting and saving it if absent.

    Scoring jobs call this so that they reuse the saved model instead of
    refitting; the fit job itself saves through the same path.
    """
    path = model_path(spark, folder, name, inputs)
    if is_saved(spark, path):
        return load_model(spark, path)
    model = fit()
    save_model(spark, model, path, overwrite=True)
    return load_model(spark, path)


def holdout_filter(holdout: bool) -> F.Column:
    cond = (F.col("obs_id") % 5) == 0
    return cond if holdout else ~cond


def current(spark: SparkSession, folder: str) -> DataFrame:
    return ObservationStore(spark, folder).current()


def regression_rows(spark: SparkSession, folder: str, holdout: bool = False) -> DataFrame:
    """Current observations with a target, split by obs_id (every fifth held out)."""
    return current(spark, folder).filter(F.col("target").isNotNull() & holdout_filter(holdout))


def labelled_rows(spark: SparkSession, folder: str, holdout: bool = False) -> DataFrame:
    return current(spark, folder).filter(F.col("label").isNotNull() & holdout_filter(holdout))
