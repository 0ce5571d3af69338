"""Jobs for imported tree ensembles: node tables and batch scoring."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.forest_score import ForestArrays, margin_column
from ..sources.forest_import import lightgbm_nodes, xgboost_nodes
from ..sources.tables import FEATURES, read_table
from .common import regression_rows

MAX_MODELS = 1000


def forest_import_xgboost(spark: SparkSession, folder: str) -> DataFrame:
    """Node table of the XGBoost JSON models."""
    return xgboost_nodes(read_table(spark, folder, "forest_models"))


def forest_import_lightgbm(spark: SparkSession, folder: str) -> DataFrame:
    """Node table of the LightGBM text models."""
    return lightgbm_nodes(read_table(spark, folder, "forest_models"))


@dataclass
class ImportedForest:
    model_id: int
    fmt: str
    mode: str
    threshold: float | None
    objective: str
    base_score: float
    arrays: ForestArrays

    def margins(self, spark: SparkSession) -> Column:
        return margin_column(spark, self.arrays, FEATURES)

    def value(self, m: Column) -> Column:
        if self.fmt == "xgboost_json":
            return F.lit(self.base_score) + m[0]
        return m[0]

    def probabilities(self, m: Column) -> Column:
        """Array of class probabilities from the margin array."""
        k = self.arrays.n_classes
        if k <= 1:
            if self.fmt == "xgboost_json":
                b = self.base_score
                import math

                z = F.lit(math.log(b / (1 - b))) + m[0]
            else:
                found = re.search(r"sigmoid:([0-9.eE+-]+)", self.objective)
                z = F.lit(float(found.group(1)) if found else 1.0) * m[0]
            p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
            return F.array(F.lit(1.0) - p1, p1)
        top = F.array_max(m)
        ex = F.transform(m, lambda v: F.exp(v - top))
        total = F.aggregate(ex, F.lit(0.0), lambda s, v: s + v)
        return F.transform(ex, lambda v: v / total)


def load_forests(spark: SparkSession, folder: str) -> list[ImportedForest]:
    models = read_table(spark, folder, "forest_models")
    meta = models.select("model_id", "format", "mode", "threshold").limit(MAX_MODELS + 1).collect()
    if len(meta) > MAX_MODELS:
        raise ValueError("too many models to score in one job")
    xgb = xgboost_nodes(models).toPandas() if any(r["format"] == "xgboost_json" for r in meta) else None
    lgb = lightgbm_nodes(models).toPandas() if any(r["format"] == "lightgbm_text" for r in meta) else None
    out = []
    for r in sorted(meta, key=lambda r: r["model_id"]):
        if r["format"] == "xgboost_json":
            nodes = xgb[xgb.model_id == r["model_id"]]
            rule, base = "xgboost", float(nodes.base_score.iloc[0])
        elif r["format"] == "lightgbm_text":
            nodes = lgb[lgb.model_id == r["model_id"]]
            rule, base = "lightgbm", 0.0
        else:
            raise ValueError(f"unknown model format {r['format']!r}")
        arrays = ForestArrays.from_pandas(nodes, rule)
        out.append(
            ImportedForest(r["model_id"], r["format"], r["mode"], r["threshold"],
                           str(nodes.objective.iloc[0]), base, arrays)
        )
    return out


def _score(spark, forests, df: DataFrame, id_col: str, keep: tuple[str, ...], build) -> DataFrame:
    out = None
    for f in forests:
        m = f.margins(spark)
        part = df.select(id_col, *keep, m.alias("_m")).select(
            F.lit(f.model_id).cast("bigint").alias("model_id"), id_col, *keep, *build(f, F.col("_m"))
        )
        out = part if out is None else out.unionByName(part)
    return out


def imported_forest_value(spark: SparkSession, folder: str) -> DataFrame:
    """Every regression ensemble applied to every scoring_batch row."""
    forests = [f for f in load_forests(spark, folder) if f.mode == "regression"]
    return _score(spark, forests, read_table(spark, folder, "scoring_batch"), "row_id", (),
                  lambda f, m: [f.value(m).alias("value")])


def imported_forest_proba(spark: SparkSession, folder: str) -> DataFrame:
    """Class probabilities of every classification ensemble, one row per class."""
    forests = [f for f in load_forests(spark, folder) if f.mode == "classification"]
    wide = _score(spark, forests, read_table(spark, folder, "scoring_batch"), "row_id", (),
                  lambda f, m: [f.probabilities(m).alias("p")])
    return wide.select("model_id", "row_id", F.posexplode("p").alias("class_index", "proba")).select(
        "model_id", "row_id", F.col("class_index").cast("int"), "proba"
    )


def imported_forest_class(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every row under every classification ensemble."""
    forests = [f for f in load_forests(spark, folder) if f.mode == "classification"]

    def build(f, m):
        p = f.probabilities(m)
        if f.arrays.n_classes <= 1:
            thr = 0.5 if f.threshold is None else f.threshold
            cls = F.when(p[1] > F.lit(thr), 1).otherwise(0)
        else:
            cls = F.array_position(p, F.array_max(p)) - 1
        return [cls.cast("int").alias("class_index")]

    return _score(spark, forests, read_table(spark, folder, "scoring_batch"), "row_id", (), build)


def imported_forest_holdout_error(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of each imported regression ensemble on current observations."""
    forests = [f for f in load_forests(spark, folder) if f.mode == "regression"]
    rows = regression_rows(spark, folder, holdout=True).select("obs_id", "target", *FEATURES)
    scored = _score(spark, forests, rows, "obs_id", ("target",), lambda f, m: [f.value(m).alias("value")])
    err = F.col("value") - F.col("target")
    return scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mean_error"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )
