"""Rows of a leaf in one task, met by visitors from other leaves in batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.RecordBatch | None]]:
    """Each leaf's own rows once (with None), then again with each batch of its visitors.

    Rows come by leaf, its own before its visitors. Visitors of empty leaves are left out.
    """
    leaf, own, hosts = None, [], None
    for batch in batches:
        leaves = batch.column("leaf").to_numpy()
        visitor = batch.column("visitor").to_numpy(zero_copy_only=False)
        changes = np.flatnonzero((leaves[1:] != leaves[:-1]) | (visitor[1:] != visitor[:-1])) + 1
        for start, end in pairwise([0, *changes.tolist(), len(leaves)] if len(leaves) else []):
            if leaves[start] != leaf:
                if own:
                    yield pa.Table.from_batches(own), None
                leaf, own, hosts = leaves[start], [], None
            if not visitor[start]:
                own.append(batch.slice(start, end - start))
                continue
            if own:
                hosts, own = pa.Table.from_batches(own), []
                yield hosts, None
            if hosts is not None:
                yield hosts, batch.slice(start, end - start)
    if own:
        yield pa.Table.from_batches(own), None


def host_column(rows: pa.Table, column: str) -> np.ndarray:
    whole = rows[column].combine_chunks()
    return matrix(whole) if column == "vec" else whole.to_numpy()


def meet(hosts: DataFrame, visitors: DataFrame | None) -> DataFrame:
    rows = hosts.withColumn("visitor", F.lit(False))
    if visitors is not None:
        rows = rows.unionByName(visitors.withColumn("visitor", F.lit(True)), allowMissingColumns=True)
    return rows.repartition("leaf").sortWithinPartitions("leaf", "visitor", "id")
