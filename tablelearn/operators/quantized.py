"""Compressed cell indexes: scalar (IVF-SQ) and product (IVF-PQ) quantisation.

Both start from a :class:`CellIndex` and store, per point, only its cell and
a code of its *residual* to the cell centre (Jégou et al. 2011):

- **scalar**: every residual component in ``bits`` bits over that
  component's range within the cell, found by one grouped min/max;
- **product**: the residual split into ``m`` sub-vectors, each replaced by
  the number of its nearest codeword among ``2**n_bits``; every subspace's
  codebook is trained by k-means on a hash sample of residuals.

The code table is written once. A search decodes codes back to vectors
inside the join (centre + decoded residual, all Catalyst expressions) and
ranks by the distance to the decoded vector, so the returned distance is
the approximate one. Cell centres are joined as a small table; codebooks are
bounded by ``2**n_bits * d`` numbers whatever the row count, so they are
inlined as literals.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .neighbors import CellIndex, nearest_centre_udf, train_centres

# The automatic product-quantiser layout: the first m of M_CHOICES that divides
# d with d / m in SUB_DIMS (otherwise 1), and the first n_bits of BIT_CHOICES
# with at least 39 * 2**n_bits training rows (otherwise 4).
M_CHOICES = (1, 2, 3, 4, 8, 12, 16, 20, 24, 28, 32, 40, 48)
SUB_DIMS = (1, 2, 3, 4, 6, 8, 10, 12, 16, 20, 24, 28, 32)
BIT_CHOICES = (8, 6, 5)
ROWS_PER_CODEWORD = 39


def auto_m(dim: int) -> int:
    for m in M_CHOICES:
        if dim % m == 0 and dim // m in SUB_DIMS:
            return m
    return 1


def auto_bits(n: int) -> int:
    for bits in BIT_CHOICES:
        if n >= ROWS_PER_CODEWORD * 2**bits:
            return bits
    return 4


def _centres_frame(index: CellIndex) -> DataFrame:
    spark = index.table.sparkSession
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(index.centres)]
    return spark.createDataFrame(rows, "cell int, centre array<double>")


def _with_residual(index: CellIndex) -> DataFrame:
    return index.table.join(_centres_frame(index), "cell").withColumn(
        "res", F.zip_with("vec", "centre", lambda x, c: x - c)
    )


def _write(df: DataFrame, path: str | None) -> DataFrame:
    if not path:
        return df
    # A folder for each build: earlier searches may still read theirs.
    path = f"{path}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _blur(index: CellIndex, by_cell: DataFrame) -> np.ndarray:
    """How far decoded vectors may be off their points, from one (cell, blur) row for each cell."""
    blur = np.zeros(index.nlist)
    for r in by_cell.select("cell", "blur").collect():
        blur[r["cell"]] = r["blur"]
    return blur * (1.0 + 1e-9)


def _decoded_index(index: CellIndex, codes: DataFrame, decode_residual: Column) -> CellIndex:
    table = codes.join(_centres_frame(index), "cell").select(
        "cell", "id",
        F.zip_with("centre", decode_residual, lambda c, r: c + r).alias("vec"),
        *index.payload,
    )
    return replace(index, table=table, blur=_blur(index, codes.groupBy("cell").agg(F.max("off").alias("blur"))))


def scalar_quantized(index: CellIndex, bits: int = 8, path: str | None = None) -> CellIndex:
    """Index whose vectors are centre + ``bits``-bit decoded residuals.

    Each component's range is taken per cell (one grouped min/max, a table
    of nlist rows), so far-off points in one cell do not coarsen the codes of
    every other cell.
    """
    if index.metric != "euclidean":
        raise ValueError("scalar quantisation is implemented for the Euclidean metric")
    dim, levels = index.dim, 2**bits - 1
    res = _with_residual(index)
    ranges = res.groupBy("cell").agg(
        F.array(*[F.min(F.col("res")[j]) for j in range(dim)]).alias("lo"),
        F.array(*[F.max(F.col("res")[j]) for j in range(dim)]).alias("hi"),
    ).select(
        "cell", "lo",
        F.transform(
            F.zip_with("hi", "lo", lambda h, l: (h - l) / F.lit(float(levels))),
            lambda st: F.when(st > 0, st).otherwise(F.lit(1.0)),
        ).alias("step"),
    )
    ranges = _write(ranges, path and path + "/ranges")
    code = F.zip_with(
        F.zip_with("res", "lo", lambda r, l: r - l), "step",
        lambda d, st: F.least(F.greatest(F.round(d / st), F.lit(0.0)), F.lit(float(levels))).cast("int"),
    )
    codes = _write(
        res.join(ranges, "cell").select("cell", "id", code.alias("code"), *index.payload),
        path and path + "/codes",
    )
    table = codes.join(ranges, "cell").join(_centres_frame(index), "cell").select(
        "cell", "id",
        F.zip_with(
            "centre", F.zip_with("lo", F.zip_with("code", "step", lambda c, st: c * st), lambda l, r: l + r),
            lambda c, r: c + r,
        ).alias("vec"),
        *index.payload,
    )
    # Rounding moves a component by half a step at most.
    half = F.sqrt(F.aggregate("step", F.lit(0.0), lambda s, x: s + x * x)) / 2
    return replace(index, table=table, blur=_blur(index, ranges.select("cell", half.alias("blur"))))


def product_quantized(index: CellIndex, m: int | None = None, n_bits: int | None = None,
                      path: str | None = None, seed: int = 0) -> CellIndex:
    """Index whose vectors are centre + concatenated codewords of the residual."""
    if index.metric != "euclidean":
        raise ValueError("product quantisation is implemented for the Euclidean metric")
    dim = index.dim
    m = m or auto_m(dim)
    if dim % m:
        raise ValueError("m must divide the vector length")
    sub = dim // m
    res = _with_residual(index)
    if n_bits is None:
        n_bits = auto_bits(res.count())
    spark = index.table.sparkSession
    codebooks, code_cols = [], []
    for j in range(m):
        part = res.select("id", F.slice("res", j * sub + 1, sub).alias("sv"))
        book = train_centres(part, "id", "sv", sub, 2**n_bits, seed=seed + j)
        codebooks.append(book)
        bc = spark.sparkContext.broadcast(book)
        code_cols.append(nearest_centre_udf(bc)(F.slice("res", j * sub + 1, sub)))
    off = F.sqrt(sum((c["cdist"] * c["cdist"] for c in code_cols), F.lit(0.0)))
    codes = _write(
        res.select("cell", "id", F.array(*[c["cell"] for c in code_cols]).alias("code"), off.alias("off"), *index.payload), path
    )
    books = [
        F.array(*[F.array(*[F.lit(float(v)) for v in word]) for word in book]) for book in codebooks
    ]
    decoded = F.flatten(F.array(*[F.element_at(books[j], F.col("code")[j] + 1) for j in range(m)]))
    return _decoded_index(index, codes, decoded)


def quantisation_error(index: CellIndex, quantized: CellIndex) -> DataFrame:
    """(id, error): distance between each stored vector and its decoded value."""
    a = index.table.select("id", F.col("vec").alias("v"))
    b = quantized.table.select("id", F.col("vec").alias("q"))
    sq = F.aggregate(F.zip_with("v", "q", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x)
    return a.join(b, "id").select("id", F.sqrt(sq).alias("error"))
