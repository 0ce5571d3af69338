"""Nearest-neighbour joins over an inverted file of cells.

The index splits the points into ``nlist`` cells around k-means centres
(trained on a hash sample) and stores each point with its cell. A search
takes two visits:

1. each probe visits a near cell, whose k-th distance bounds its answer;
2. it visits only those other cells that can hold a nearer point: a point of
   a cell lies within the cell's radius, within its box, and on the cell's side
   of the plane halfway to the centre next to the probe.

**Exact** searches choose among all cells, **approximate** ones (IVF-flat)
among the ``nprobe`` nearest. Ties are broken by the smaller id.

Probes and cells meet in tasks that compare whole blocks of vectors and return
at most k rows for each visit, so no table of pairs is built. Cells of many
points are split into leaves of bounded size, so no task holds a large one whole.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field, replace
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.distances import canonical_metric, distance_values, euclidean_lower_bound_factor
from ..functions.vectors import valid_vector
from ..session import materialize, path_exists, read_text_file, scratch_dir, write_text_file
from .visits import host_column, matrix, meet, visits

_CHUNK = 256
#: Cells of more points are searched in parts of about this size.
LEAF_POINTS = 4_096


def _transform_expr(metric: str, vec: Column, dim: int) -> Column:
    """Vector in the space where cells are built (normalised for angular metrics)."""
    if metric == "cosine":
        norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda s, x: s + x * x))
        return F.when(norm > 0, F.transform(vec, lambda x: x / norm))
    if metric == "correlation":
        mean = F.aggregate(vec, F.lit(0.0), lambda s, x: s + x) / F.lit(float(dim))
        centred = F.transform(vec, lambda x: x - mean)
        norm = F.sqrt(F.aggregate(centred, F.lit(0.0), lambda s, x: s + x * x))
        return F.when(norm > 0, F.transform(centred, lambda x: x / norm))
    return vec


def _sq_dists(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Exact squared distances (no expansion), chunked to bound memory."""
    out = np.zeros((x.shape[0], c.shape[0]))
    rows = max(1, 32_768 // max(1, c.shape[0]))  # a block that stays in the processor's cache
    for s in range(0, x.shape[0], rows):
        for a, b in zip(x[s : s + rows].T, c.T):
            out[s : s + rows] += (a[:, None] - b) ** 2
    return out


def _rough_squares(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, float]:
    """Squared distances by one matrix product, and how far rounding may put them off."""
    x2, c2 = (x * x).sum(1), (c * c).sum(1)
    # As one product, since adding the squares to a whole matrix takes longer than the product.
    squares = np.c_[-2.0 * x, np.ones(len(x)), x2] @ np.c_[c, c2, np.ones(len(c))].T
    return squares, 1e-13 * float(x2.max(initial=0.0) + c2.max(initial=0.0))


def _stack(series: pd.Series, dim: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, dim))
    return np.stack(series.to_numpy()).astype(float, copy=False)


def _nearest_centres(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, distance) of each row's nearest centre; ties go to the smaller number."""
    nearest = np.zeros(len(x), np.int64)
    middle = c.mean(axis=0)
    for at in range(0, len(x), _CHUNK):
        some = x[at : at + _CHUNK]
        squares, off = _rough_squares(some - middle, c - middle)
        found = squares.argmin(axis=1)
        # Where rounding could decide, exact distances do.
        close = np.count_nonzero(~(squares > (squares.min(axis=1) + 2 * off)[:, None]), axis=1) > 1
        found[close] = _sq_dists(some[close], c).argmin(axis=1)
        nearest[at : at + _CHUNK] = found
    return nearest, distance_values("euclidean", x.T, c[nearest].T)


def nearest_centre_udf(centres_bc):
    """Pandas UDF: (cell, distance) of each vector's nearest centre."""

    @F.pandas_udf("cell int, cdist double")
    def nearest(v: pd.Series) -> pd.DataFrame:
        c = centres_bc.value
        x = _stack(v, c.shape[1])
        if x.shape[0] == 0:
            return pd.DataFrame({"cell": pd.Series([], dtype="int32"), "cdist": pd.Series([], dtype=float)})
        cell, cdist = _nearest_centres(x, c)
        return pd.DataFrame({"cell": cell.astype("int32"), "cdist": cdist})

    return nearest


def train_centres(
    df: DataFrame, id_col: str, vec_col: str, dim: int, k: int, iters: int = 10, seed: int = 0,
    sample_per_centre: int = 256,
) -> np.ndarray:
    """k-means centres from a deterministic hash sample of the rows."""
    spark = df.sparkSession
    n = df.count()
    frac = min(1.0, sample_per_centre * k / max(n, 1))
    h = F.xxhash64(F.col(id_col), F.lit(seed))
    sample = df.select(id_col, vec_col)
    if frac < 1.0:
        sample = sample.filter((F.pmod(h, F.lit(1 << 30)) / F.lit(float(1 << 30))) < F.lit(frac))
    init = sample.orderBy(h, id_col).limit(k).collect()
    centres = np.array([r[vec_col] for r in init], dtype=float).reshape(-1, dim)
    if centres.shape[0] == 0:
        return np.zeros((0, dim))
    sample = sample.persist()
    for _ in range(iters):
        bc = spark.sparkContext.broadcast(centres)
        assigned = sample.withColumn("a", nearest_centre_udf(bc)(F.col(vec_col)))
        rows = (
            assigned.groupBy(F.col("a.cell").alias("cell"))
            .agg(*[F.avg(F.col(vec_col)[j]).alias(f"m{j}") for j in range(dim)])
            .collect()
        )
        new = centres.copy()
        for r in rows:
            new[r["cell"]] = [r[f"m{j}"] for j in range(dim)]
        bc.unpersist()
        if np.allclose(new, centres, rtol=0, atol=1e-12):
            centres = new
            break
        centres = new
    sample.unpersist()
    return centres


@dataclass
class CellIndex:
    """Points stored with their cell, plus per-cell bounds kept on the driver."""

    dim: int
    metric: str
    p: float
    centres: np.ndarray
    radius: np.ndarray  # -1 for a cell without points
    low: np.ndarray
    high: np.ndarray
    sizes: np.ndarray
    table: DataFrame
    id_col: str = "id"
    payload: tuple[str, ...] = field(default_factory=tuple)
    blur: np.ndarray | None = None  # how far a stored vector may be off its point, by cell

    @property
    def nlist(self) -> int:
        return int(self.centres.shape[0])


def default_nlist(n: int) -> int:
    return max(1, int(round(math.sqrt(max(n, 1)))))


def default_nprobe(nlist: int) -> int:
    return min(nlist, max(1, int(math.ceil(2 * math.sqrt(nlist)))))


def build_index(
    points: DataFrame,
    id_col: str,
    vec_col: str,
    dim: int,
    metric: str = "euclidean",
    p: float = 2.0,
    nlist: int | None = None,
    payload: Sequence[str] = (),
    path: str | None = None,
    seed: int = 0,
) -> CellIndex:
    """Assign valid points to cells; with ``path``, save the index there or load the one it holds.

    ``path`` must name the points and all settings, since a saved index is
    taken as it is. Every build writes a folder of its own and is named in
    ``current`` when complete, so files that a search reads never change.
    """
    spark = points.sparkSession
    if path and path_exists(spark, f"{path}/current"):
        build = f"{path}/{read_text_file(spark, f'{path}/current')}"
        rows = spark.read.parquet(f"{build}/centres").orderBy("cell").collect()
        centres = np.array([r["centre"] for r in rows], dtype=float).reshape(-1, dim)
        return _bounded_index(
            spark.read.parquet(f"{build}/points"), centres, dim, canonical_metric(metric), p, id_col, payload
        )
    metric = canonical_metric(metric)
    base = points.filter(valid_vector(vec_col, dim)).select(
        F.col(id_col).alias("id"), F.col(vec_col).alias("vec"), *payload
    )
    base = base.withColumn("tvec", _transform_expr(metric, F.col("vec"), dim)).filter(
        F.col("tvec").isNotNull()
    )
    n = base.count()
    k = min(nlist or default_nlist(n), max(n, 1))
    centres = train_centres(base, "id", "tvec", dim, k, seed=seed)
    bc = spark.sparkContext.broadcast(centres)
    assigned = base.withColumn("a", nearest_centre_udf(bc)(F.col("tvec"))).select(
        F.col("a.cell").alias("cell"),
        F.col("a.cdist").alias("cdist"),
        "id",
        "vec",
        "tvec",
        *payload,
    )
    if path:
        name = uuid.uuid4().hex
        build = f"{path}/{name}"
        assigned.repartition("cell").sortWithinPartitions("cell", "id").write.parquet(f"{build}/points")
        assigned = spark.read.parquet(f"{build}/points")
        saved = [(i, [float(v) for v in c]) for i, c in enumerate(centres)]
        spark.createDataFrame(saved, "cell int, centre array<double>").write.parquet(f"{build}/centres")
        write_text_file(spark, f"{path}/current", name)
    return _bounded_index(assigned, centres, dim, metric, p, id_col, payload)


def _bounded_index(
    assigned: DataFrame, centres: np.ndarray, dim: int, metric: str, p: float, id_col: str, payload: Sequence[str]
) -> CellIndex:
    """The index over assigned points, with the size, radius and box of each cell."""
    stats = (
        assigned.groupBy("cell")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("cdist").alias("r"),
            F.array(*[F.min(F.get("vec", j)) for j in range(dim)]).alias("low"),
            F.array(*[F.max(F.get("vec", j)) for j in range(dim)]).alias("high"),
        )
        .collect()
    )
    k = centres.shape[0]
    radius, sizes = np.full(k, -1.0), np.zeros(k, np.int64)
    low, high = np.zeros((k, dim)), np.zeros((k, dim))
    for r in stats:
        radius[r["cell"]], sizes[r["cell"]] = r["r"], r["n"]
        low[r["cell"]], high[r["cell"]] = r["low"], r["high"]
    table = assigned.select("cell", "id", "vec", *payload)
    return CellIndex(dim, metric, p, centres, radius, low, high, sizes, table, id_col, tuple(payload))


def _box_bound(metric: str, p: float, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray | float:
    """Least distance between each row of ``x`` and any vector in each box."""
    if metric in ("manhattan", "chebyshev", "minkowski", "canberra"):
        nearest = [np.clip(a[:, None], lo, hi) for a, lo, hi in zip(x.T, low.T, high.T)]
        return distance_values(metric, x.T[:, :, None], nearest, p)
    if metric == "braycurtis":
        sides = list(zip(x.T[:, :, None], low.T, high.T))
        apart = sum(np.abs(a - np.clip(a, lo, hi)) for a, lo, hi in sides)
        most = sum(np.maximum(np.abs(a + lo), np.abs(a + hi)) for a, lo, hi in sides)
        return apart / np.where(most > 0, most, 1.0)
    return 0.0


def _cell_bounds(index: CellIndex, tvec: np.ndarray, vec: np.ndarray, squares: np.ndarray, off: float) -> np.ndarray:
    """Lower bound of the distance between each probe and any point of each cell."""
    c, metric = index.centres, index.metric
    nearest = squares.argmin(axis=1)
    between, off_between = _rough_squares(c[nearest], c)
    with np.errstate(all="ignore"):
        ball = np.sqrt(np.maximum(squares - off, 0.0)) - index.radius
        # A point of a cell is no nearer to another cell's centre than to its own.
        plane = (squares - squares[np.arange(len(c[nearest])), nearest][:, None] - 2 * off) / (
            2.0 * np.sqrt(np.maximum(between, 0.0) + off_between)
        )
        e = np.fmax(ball, plane)
        if index.blur is not None:
            e = e - index.blur
        e = np.fmax(e, 0.0)
        if metric in ("cosine", "correlation"):
            bound = 0.5 * e * e
        elif metric in ("braycurtis", "canberra"):
            sides = np.maximum(np.abs(index.low), np.abs(index.high))
            total = np.sum if metric == "braycurtis" else np.max
            most = total(np.abs(vec), axis=1)[:, None] + total(sides, axis=1)
            bound = e / np.where(most > 0, most, 1.0)
        else:
            bound = euclidean_lower_bound_factor(metric, index.dim, index.p) * e
        bound = np.fmax(bound, _box_bound(metric, index.p, vec, index.low, index.high))
    # Float slack: a cell is only skipped when its bound clearly exceeds.
    return bound * (1.0 - 1e-9) - 1e-12


class _Leaves:
    """Cells with points, and the leaves that hold them."""

    def __init__(self, index: CellIndex, k: int, nprobe: int, alike: dict[int, int] | None = None):
        live = np.flatnonzero(index.radius >= 0)
        #: Cells whose points all have one number, and that number: no probe with this number has a neighbour there.
        self.alike = np.array([c in (alike or {}) for c in live.tolist()], bool)
        self.number = np.array([(alike or {}).get(c, 0) for c in live.tolist()], np.int64)
        self.cells = live
        self.index = replace(
            index, table=None, centres=index.centres[live], radius=index.radius[live], low=index.low[live],
            high=index.high[live], sizes=index.sizes[live], blur=None if index.blur is None else index.blur[live],
        )
        self.parts = np.maximum(1, -(-self.index.sizes // LEAF_POINTS))
        self.first = np.r_[0, np.cumsum(self.parts)].astype(np.int64)
        self.enough = 4 * k
        self.nprobe = min(nprobe, len(live))

    def searched(self, squares: np.ndarray) -> np.ndarray | None:
        """Which cells are among the ``nprobe`` nearest of each probe; None for all."""
        if self.nprobe >= len(self.cells):
            return None
        chosen = np.zeros(squares.shape, bool)
        np.put_along_axis(chosen, np.argpartition(squares, self.nprobe - 1, axis=1)[:, : self.nprobe], True, axis=1)
        return chosen

    def barred(self, apart: np.ndarray) -> np.ndarray:
        """Which cells hold no neighbour of each probe, by their numbers."""
        return self.alike & (self.number == apart[:, None])

    def home(self, tvec: np.ndarray, apart: np.ndarray) -> np.ndarray:
        """A leaf near each probe that holds enough points to bound its k-th distance."""
        squares, _ = _rough_squares(tvec, self.index.centres)
        searched = self.searched(squares)
        size = np.minimum(self.index.sizes // self.parts, self.enough)
        size = np.broadcast_to(size, squares.shape) if searched is None else np.where(searched, size, -1)
        if self.alike.any():
            size = np.where(self.barred(apart), np.minimum(size, 0), size)
        cell = np.where(size == size.max(axis=1)[:, None], squares, np.inf).argmin(axis=1)
        return self.first[cell] + np.arange(len(cell)) % self.parts[cell]

    def reached(
        self, tvec: np.ndarray, vec: np.ndarray, most: np.ndarray, home: np.ndarray, apart: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of all other leaves that may hold a point within ``most`` of the row."""
        squares, off = _rough_squares(tvec, self.index.centres)
        reached = ~(_cell_bounds(self.index, tvec, vec, squares, off) > most[:, None])
        if self.alike.any():
            reached &= ~self.barred(apart)
        searched = self.searched(squares)
        rows, cells = np.divmod(np.flatnonzero(reached if searched is None else reached & searched), len(self.cells))
        parts = self.parts[cells]
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        rows, leaves = np.repeat(rows, parts), np.repeat(self.first[cells], parts) + nth
        other = leaves != home[rows]
        return rows[other], leaves[other]


def _home_udf(leaves):
    @F.arrow_udf(T.IntegerType())
    def home(tvec: pa.Array, apart: pa.Array) -> pa.Array:
        x = matrix(tvec) if len(tvec) else np.zeros((0, 1))
        own = apart.to_numpy(zero_copy_only=False)
        found = [leaves.value.home(x[at : at + _CHUNK], own[at : at + _CHUNK]) for at in range(0, len(x), _CHUNK)]
        return pa.array(np.concatenate(found) if found else [], pa.int32())

    return home


def _reached_udf(leaves):
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def reached(tvec: pa.Array, vec: pa.Array, most: pa.Array, home: pa.Array, apart: pa.Array) -> pa.Array:
        starts, found = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(tvec), _CHUNK):
            x, raw, m, h, own = (column.slice(at, _CHUNK) for column in (tvec, vec, most, home, apart))
            rows, where = leaves.value.reached(matrix(x), matrix(raw), m.to_numpy(), h.to_numpy(), own.to_numpy(zero_copy_only=False))
            starts.append(starts[-1][-1] + np.searchsorted(rows, np.arange(1, len(x) + 1)))
            found.append(where)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(starts), pa.int32()), pa.array(np.concatenate(found), pa.int32()))

    return reached


def _nearest(
    metric: str, p: float, x: np.ndarray, y: np.ndarray, ids: np.ndarray, k: int, most: np.ndarray, barred: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of x, row of y, distance) of the k nearest within ``most``, by row, distance and id."""
    with np.errstate(all="ignore"):
        if metric == "euclidean":
            middle = y.mean(axis=0)
            far, off = _rough_squares(x - middle, y - middle)
            limit = most * most * (1.0 + 1e-12) + off
        else:
            far, off = distance_values(metric, x.T[:, :, None], y.T[:, None, :], p), 0.0
            limit = most
        if barred is not None:
            np.copyto(far, np.nan, where=barred)
        near = far <= limit[:, None]
        if y.shape[0] > k and np.count_nonzero(near) > 4 * k * len(x):
            # Not-a-number sorts last, so it bounds nothing.
            limit = np.fmin(limit, np.partition(far, k - 1, axis=1)[:, k - 1] + 2 * off)
            near = far <= limit[:, None]
        rows, columns = np.divmod(np.flatnonzero(near), y.shape[0])
        d = distance_values(metric, x[rows].T, y[columns].T, p)
    kept = d <= most[rows]
    rows, columns, d = rows[kept], columns[kept], d[kept]
    order = np.lexsort((ids[columns], d, rows))
    rows = rows[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    order = order[first]
    return rows[first], columns[order], d[order]


def _visit(index: CellIndex, hosts: DataFrame, visitors: DataFrame, k: int, kept: Sequence[str], apart: bool) -> DataFrame:
    """Columns ``kept`` of the visitors with ``found``, their k nearest points of the leaf within ``most``."""
    types = {f.name: f.dataType for f in [*hosts.schema, *visitors.schema]}
    near = T.StructType([T.StructField("distance", T.DoubleType()), *[T.StructField(c, types[c]) for c in ("id", *index.payload)]])
    schema = T.StructType([*[T.StructField(c, types[c]) for c in kept], T.StructField("found", T.ArrayType(near))])
    metric, p, payload = index.metric, index.p, index.payload

    def search_leaves(batches):
        for own, guests in visits(batches):
            if guests is None:
                continue
            y, ids = host_column(own, "vec"), own["id"].to_numpy()
            for at in range(0, len(guests), _CHUNK):
                some = guests.slice(at, _CHUNK)
                barred = some["apart"].to_numpy()[:, None] == own["apart"].to_numpy() if apart else None
                rows, columns, d = _nearest(metric, p, matrix(some["vec"]), y, ids, k, some["most"].to_numpy(), barred)
                taken = own.select(["id", *payload]).take(pa.array(columns)).combine_chunks()
                values = [pa.array(d), *(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in taken.columns)]
                starts = pa.array(np.searchsorted(rows, np.arange(len(some) + 1)), pa.int32())
                found = pa.ListArray.from_arrays(starts, pa.StructArray.from_arrays(values, ["distance", "id", *payload]))
                yield pa.RecordBatch.from_arrays([*(some[c] for c in kept), found], [*kept, "found"])

    return meet(hosts, visitors).mapInArrow(search_leaves, schema)


def _alike_cells(index: CellIndex, number: Column) -> dict[int, int]:
    """Cells whose points all have one number, with that number."""
    number = number.cast("long")
    cells = index.table.groupBy("cell").agg(F.min(number).alias("low"), F.max(number).alias("high"), F.count_if(number.isNull()).alias("none"))
    return {r["cell"]: r["low"] for r in cells.filter("low = high AND none = 0").collect()}


def search(
    index: CellIndex,
    probes: DataFrame,
    id_col: str,
    vec_col: str,
    k: int,
    exact: bool = True,
    nprobe: int | None = None,
    keep: Sequence[str] = (),
    apart: tuple[Column, Column] | None = None,
    nearest_of: str | None = None,
    within: Column | None = None,
) -> DataFrame:
    """k nearest index points per valid probe.

    Returns ``(qid, rank, nid, distance, <payload>, <keep>)``. ``apart`` is a
    number of each probe and one of each index row (its columns are ``id`` and
    the payload); pairs with equal numbers are no neighbours, as for folds of a
    cross-validation or a point itself. With ``nearest_of``, a column of
    ``keep``, only the nearest neighbours (k = 1) over all probes of each value
    are wanted; other probes may be left out, which spares them most visits.
    ``within`` is the largest distance wanted of each probe, null for any.
    """
    spark = probes.sparkSession
    scratch_dir(spark)
    nprobe = index.nlist if exact else default_nprobe(index.nlist) if nprobe is None else nprobe
    own, other = apart or (F.lit(0), F.lit(0))
    leaves = _Leaves(index, k, nprobe, _alike_cells(index, other) if apart else None)
    q = probes.filter(valid_vector(vec_col, index.dim)).select(
        F.col(id_col).alias("id"), F.col(vec_col).alias("vec"), own.cast("long").alias("apart"), *keep,
        F.coalesce(F.lit(None) if within is None else within, F.lit(float("inf"))).alias("most"),
    )
    tvec = _transform_expr(index.metric, F.col("vec"), index.dim)
    q = q.filter(tvec.isNotNull())
    out = ["qid", "rank", "nid", "distance", *index.payload, *keep]
    if not len(leaves.cells):
        empty = [F.lit(None).cast(index.table.schema[c].dataType).alias(c) for c in index.payload]
        return q.limit(0).select(
            F.col("id").alias("qid"), F.lit(0).alias("rank"), F.col("id").alias("nid"), F.lit(0.0).alias("distance"), *empty, *keep
        )
    shared = spark.sparkContext.broadcast(leaves)
    places = spark.createDataFrame(
        list(zip(leaves.cells.tolist(), leaves.first.tolist(), leaves.parts.tolist())), "cell int, first int, parts int"
    )
    hosts = index.table.withColumn("apart", other.cast("long")).join(F.broadcast(places), "cell").select(
        (F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int").alias("leaf"), "id", "vec", "apart", *index.payload
    )
    first = q.withColumn("leaf", _home_udf(shared)(tvec, "apart"))
    first = _visit(index, hosts, first, k, ["id", "vec", "apart", "leaf", "most", *keep], apart is not None).transform(materialize)
    most = F.when(F.size("found") >= k, F.element_at("found", -1)["distance"]).otherwise(F.col("most"))
    first = first.withColumn("most", most)
    if nearest_of:
        # The nearest one found by any probe of a value bounds the search of all others.
        bounds = first.groupBy(F.col(nearest_of).alias("of")).agg(F.min("most").alias("least"))
        first = first.join(bounds, F.col(nearest_of) == F.col("of")).withColumn("most", F.col("least")).drop("of", "least")
    second = first.withColumn("leaf", F.explode(_reached_udf(shared)(tvec, "vec", "most", "leaf", "apart"))).drop("found")
    second = _visit(index, hosts, second, k, ["id", *keep], apart is not None).filter(F.size("found") > 0)
    if nearest_of:
        first = first.filter(F.get("found", F.lit(0))["distance"] <= F.col("most"))
    both = first.select("id", *keep, "found").unionByName(second).groupBy("id", *keep)
    nearest = both.agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    return nearest.select(F.col("id").alias("qid"), *keep, F.posexplode("found").alias("at", "near")).select(
        "qid", *keep, (F.col("at") + 1).alias("rank"), F.col("near.id").alias("nid"), "near.distance",
        *[F.col("near")[c].alias(c) for c in index.payload],
    ).select(*out)


def vote(neigh: DataFrame, label_col: str = "label") -> DataFrame:
    """Unweighted vote per probe: most votes, ties to the smaller label."""
    counts = neigh.groupBy("qid", label_col).agg(F.count(F.lit(1)).alias("votes"))
    return counts.groupBy("qid").agg(
        F.max_by(F.col(label_col), F.struct(F.col("votes"), -F.col(label_col))).alias("pred_label")
    )
