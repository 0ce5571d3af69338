"""Readers for the input tables, each with a declared schema.

Reading with a declared schema avoids inference, keeps column types stable
across deliveries, and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEATURES = [f"f{j:02d}" for j in range(1, 11)]

OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        *[T.StructField(f, T.DoubleType()) for f in FEATURES],
        T.StructField("label", T.StringType()),
        T.StructField("target", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

SCORING_BATCH_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        *[T.StructField(f, T.DoubleType()) for f in ["f04", "f01", "f10", "f02", "f07", "f03", "f09", "f05", "f08", "f06"]],
    ]
)

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("coords", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.IntegerType()),
        T.StructField("y", T.DoubleType()),
    ]
)

PROBES_SCHEMA = T.StructType(
    [T.StructField("probe_id", T.LongType()), T.StructField("coords", T.ArrayType(T.DoubleType()))]
)

START_CENTROIDS_SCHEMA = T.StructType(
    [T.StructField("centroid_id", T.IntegerType()), T.StructField("center", T.ArrayType(T.DoubleType()))]
)

LABEL_LEVELS_SCHEMA = T.StructType(
    [
        T.StructField("level", T.StringType()),
        T.StructField("level_pos", T.IntegerType()),
        T.StructField("class_weight", T.DoubleType()),
    ]
)

FOREST_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("format", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS = {
    "observations": OBSERVATIONS_SCHEMA,
    "scoring_batch": SCORING_BATCH_SCHEMA,
    "points": POINTS_SCHEMA,
    "probes": PROBES_SCHEMA,
    "start_centroids": START_CENTROIDS_SCHEMA,
    "label_levels": LABEL_LEVELS_SCHEMA,
    "forest_models": FOREST_MODELS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
