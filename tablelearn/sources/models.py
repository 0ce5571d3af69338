"""Model persistence: parameter metadata plus Parquet tables.

A saved model is a folder::

    <path>/metadata.json      {"kind": ..., "params": {...}, "tables": [...]}
    <path>/<table>/           one Parquet table per array-valued state

Floats in the metadata are written with ``repr`` and so round-trip bit for
bit; tables are Parquet doubles. Loading dispatches on the stored ``kind``
through a registry that model classes join with :func:`register`. Saving
over an existing model fails unless ``overwrite=True``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from ..session import delete_path, path_exists, read_text_file, write_text_file

_REGISTRY: dict[str, type] = {}


def register(kind: str):
    def deco(cls):
        _REGISTRY[kind] = cls
        cls.KIND = kind
        return cls

    return deco


class ModelExists(FileExistsError):
    pass


def save_parts(
    spark: SparkSession,
    path: str,
    kind: str,
    params: dict,
    tables: dict[str, DataFrame] | None = None,
    overwrite: bool = False,
) -> None:
    path = path.rstrip("/")
    if path_exists(spark, path):
        if not overwrite:
            raise ModelExists(f"a model is already saved at {path}")
        delete_path(spark, path)
    tables = tables or {}
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}")
    meta = {"kind": kind, "params": params, "tables": sorted(tables)}
    # Metadata last: a folder without it is an unfinished save.
    write_text_file(spark, f"{path}/metadata.json", json.dumps(meta))


def load_parts(spark: SparkSession, path: str):
    path = path.rstrip("/")
    meta = json.loads(read_text_file(spark, f"{path}/metadata.json"))
    tables = {name: spark.read.parquet(f"{path}/{name}") for name in meta["tables"]}
    return meta["kind"], meta["params"], tables


def is_saved(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path.rstrip("/") + "/metadata.json")


def save_model(spark: SparkSession, model, path: str, overwrite: bool = False) -> None:
    params, tables = model.to_parts(spark)
    save_parts(spark, path, model.KIND, params, tables, overwrite=overwrite)


def load_model(spark: SparkSession, path: str):
    kind, params, tables = load_parts(spark, path)
    if kind not in _REGISTRY:
        raise ValueError(f"unknown model kind {kind!r}")
    return _REGISTRY[kind].from_parts(spark, params, tables)
