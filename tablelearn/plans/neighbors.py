"""Neighbour jobs: similarity joins, votes, regressions and metric tables.

A vector is valid when it is non-null, has 8 elements and all are finite;
invalid points are not indexed and invalid probes get no neighbours (or a
null answer where every probe gets a row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.distances import distance, kernel
from ..functions.vectors import valid_vector
from ..operators.neighbors import CellIndex, build_index, search, vote
from ..operators.quantized import product_quantized, scalar_quantized
from ..session import fingerprint, path_exists, store_dir
from ..sources.tables import read_table, table_path

DIM = 8
K = 5
METRICS = ("manhattan", "chebyshev", "minkowski", "braycurtis", "canberra", "cosine", "correlation")
MINKOWSKI_P = 3.0


def point_index(
    spark: SparkSession,
    folder: str,
    metric: str = "euclidean",
    p: float = 2.0,
    require: str | None = None,
    where=None,
    tag: str = "",
    nlist: int | None = None,
) -> CellIndex:
    """Cell index over valid points (optionally those with ``require`` non-null).

    The index table is written under the store, keyed by the input version,
    so later searches reuse it. Only angular metrics need cells of their own;
    all others share the Euclidean ones.
    """
    pts = read_table(spark, folder, "points")
    if require:
        pts = pts.filter(F.col(require).isNotNull())
    if where is not None:
        pts = pts.filter(where)
    fp = fingerprint(spark, table_path(folder, "points"))
    cells = metric if metric in ("cosine", "correlation") else "euclidean"
    path = f"{store_dir(spark)}/indexes/{fp}/{cells}-{require}-{tag}-{nlist}"
    return build_index(
        pts, "point_id", "coords", DIM, metric=metric, p=p, nlist=nlist,
        payload=("label", "y"), path=path,
    )


def _as_join(res: DataFrame, metric: str | None = None) -> DataFrame:
    cols = [
        F.col("qid").alias("probe_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("nid").alias("point_id"),
        F.col("distance"),
    ]
    if metric:
        cols = [F.lit(metric).alias("metric")] + cols
    return res.select(*cols)


def knn_join_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact five nearest points (Euclidean) of every valid probe."""
    idx = point_index(spark, folder)
    return _as_join(search(idx, read_table(spark, folder, "probes"), "probe_id", "coords", K))


def knn_join_ivfflat(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate five nearest points through ~sqrt(n) cells, probing 2*sqrt(nlist)."""
    idx = point_index(spark, folder)
    return _as_join(
        search(idx, read_table(spark, folder, "probes"), "probe_id", "coords", K, exact=False)
    )


# Product quantiser layout for the 8-long point vectors: one codebook per coordinate.
PQ_SUBVECTORS = 8


def _store_path(spark: SparkSession, folder: str, name: str) -> str:
    fp = fingerprint(spark, table_path(folder, "points"))
    return f"{store_dir(spark)}/indexes/{fp}/{name}"


def knn_join_ivfsq(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest points through the cells, ranked on 8-bit scalar-quantised residuals."""
    idx = scalar_quantized(point_index(spark, folder), bits=8, path=_store_path(spark, folder, "sq8"))
    return _as_join(
        search(idx, read_table(spark, folder, "probes"), "probe_id", "coords", K, exact=False)
    )


def knn_join_ivfpq(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest points through the cells, ranked on product-quantised residual codes."""
    idx = product_quantized(
        point_index(spark, folder), m=PQ_SUBVECTORS, path=_store_path(spark, folder, f"pq{PQ_SUBVECTORS}")
    )
    return _as_join(
        search(idx, read_table(spark, folder, "probes"), "probe_id", "coords", K, exact=False)
    )


def knn_join_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Exact five nearest points under each non-Euclidean metric, stacked."""
    probes = read_table(spark, folder, "probes")
    out = None
    for m in METRICS:
        p = MINKOWSKI_P if m == "minkowski" else 2.0
        idx = point_index(spark, folder, metric=m, p=p)
        part = _as_join(search(idx, probes, "probe_id", "coords", K), metric=m)
        out = part if out is None else out.unionByName(part)
    return out


def _all_probes(spark, folder) -> DataFrame:
    return read_table(spark, folder, "probes").select("probe_id")


def labelled_neighbours(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    idx = point_index(spark, folder, require="label")
    return search(idx, read_table(spark, folder, "probes"), "probe_id", "coords", k)


def knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted five-neighbour vote per probe; null for invalid probes."""
    votes = vote(labelled_neighbours(spark, folder)).withColumnRenamed("qid", "probe_id")
    return _all_probes(spark, folder).join(votes, "probe_id", "left").select(
        "probe_id", F.col("pred_label").cast("int").alias("pred_label")
    )


def knn_class_proba(spark: SparkSession, folder: str) -> DataFrame:
    """Vote share per label seen in the index; null shares for invalid probes."""
    neigh = labelled_neighbours(spark, folder)
    levels = [
        r["label"]
        for r in read_table(spark, folder, "points")
        .filter(valid_vector("coords", DIM) & F.col("label").isNotNull())
        .select("label").distinct().orderBy("label").limit(10_001).collect()
    ]
    if len(levels) > 10_000:
        raise ValueError("too many distinct labels for per-level probabilities")
    counts = neigh.groupBy("qid", "label").agg(F.count(F.lit(1)).alias("votes"))
    valid = read_table(spark, folder, "probes").select(
        "probe_id", valid_vector("coords", DIM).alias("ok")
    )
    grid = valid.select("probe_id", "ok", F.explode(F.array(*[F.lit(v) for v in levels])).alias("label"))
    return grid.join(
        counts.withColumnRenamed("qid", "probe_id"), ["probe_id", "label"], "left"
    ).select(
        "probe_id",
        F.col("label").cast("int").alias("label"),
        F.when(F.col("ok"), F.coalesce(F.col("votes"), F.lit(0)) / F.lit(float(K))).alias("proba"),
    )


def knn_regress(spark: SparkSession, folder: str) -> DataFrame:
    """Mean outcome of the five nearest points with an outcome."""
    idx = point_index(spark, folder, require="y")
    neigh = search(idx, read_table(spark, folder, "probes"), "probe_id", "coords", K)
    pred = neigh.groupBy("qid").agg(F.avg("y").alias("pred")).withColumnRenamed("qid", "probe_id")
    return _all_probes(spark, folder).join(pred, "probe_id", "left")


def knn_regress_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Five-neighbour regression of held-out points (id % 5 = 0) from the rest."""
    idx = point_index(
        spark, folder, require="y", where=(F.col("point_id") % 5) != 0, tag="train"
    )
    queries = read_table(spark, folder, "points").filter(
        (F.col("point_id") % 5 == 0) & F.col("y").isNotNull()
    ).select("point_id", "coords", F.col("label").alias("qlabel"), F.col("y").alias("qy"))
    neigh = search(idx, queries, "point_id", "coords", K, keep=("qlabel", "qy"))
    pred = neigh.groupBy("qid", "qlabel", "qy").agg(F.avg("y").alias("pred"))
    err = F.col("pred") - F.col("qy")
    return pred.groupBy(F.col("qlabel").alias("label")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


K_GRID = (1, 3, 5, 7, 9)


def knn_k_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validated vote accuracy per neighbour count.

    One search finds, for every labelled point, its nine nearest points of the
    other folds (pairs in the same fold are no neighbours); the
    votes for every k in the grid come from prefixes of that ranking.
    """
    idx = point_index(spark, folder, require="label")
    pts = read_table(spark, folder, "points").filter(F.col("label").isNotNull()).select(
        "point_id", "coords", F.col("label").alias("qlabel")
    )
    folds = (F.col("point_id") % 5, F.col("id") % 5)
    neigh = search(idx, pts, "point_id", "coords", max(K_GRID), keep=("qlabel",), apart=folds)
    total = idx.table.count()
    rows = []
    for k in K_GRID:
        sub = neigh.filter(F.col("rank") <= k)
        v = vote(sub).join(sub.select("qid", "qlabel").distinct(), "qid")
        rows.append(
            v.agg(
                F.lit(k).alias("k"),
                (F.count_if(F.col("pred_label") == F.col("qlabel")) / F.lit(float(total))).alias("accuracy"),
            )
        )
    acc = rows[0]
    for r in rows[1:]:
        acc = acc.unionByName(r)
    got = [(int(r["k"]), float(r["accuracy"])) for r in acc.collect()]
    best = sorted(got, key=lambda t: (-t[1], t[0]))[0][0]
    return spark.createDataFrame(
        [(k, a, k == best) for k, a in sorted(got)], "k int, accuracy double, best boolean"
    )


def knn_spec_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Vote classifier through the generic specification: approximate cell search."""
    from ..operators.spec import NearestNeighborSpec

    spec = NearestNeighborSpec(neighbors=5, dist_power=2.0)
    model = spec.fit(
        read_table(spark, folder, "points").filter(F.col("label").isNotNull()),
        "point_id", "coords", "label", DIM,
    )
    return model.predict(read_table(spark, folder, "probes"), "probe_id", "coords").select(
        "probe_id", F.col("pred_label").cast("int").alias("pred_label")
    )


def _probe_centroid_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every probe with every starting centroid.

    The centroid table is a declared, fixed set of centres (a handful of
    rows); it is checked to be small and broadcast to the probe scan.
    """
    cents = read_table(spark, folder, "start_centroids")
    if cents.limit(10_001).count() > 10_000:
        raise ValueError("too many centroids to pair with every probe")
    probes = read_table(spark, folder, "probes").withColumn("_k", F.lit(1))
    return probes.join(F.broadcast(cents.withColumn("_k", F.lit(1))), "_k").drop("_k")


def probe_centroid_distances(spark: SparkSession, folder: str) -> DataFrame:
    """All supported distances between each probe and each starting centroid."""
    pairs = _probe_centroid_pairs(spark, folder)
    ok = valid_vector("coords", DIM)
    a, b = F.col("coords"), F.col("center")
    cols = []
    for name, metric, p in [
        ("euclidean", "euclidean", 2.0), ("manhattan", "manhattan", 2.0),
        ("chebyshev", "chebyshev", 2.0), ("minkowski", "minkowski", MINKOWSKI_P),
        ("braycurtis", "braycurtis", 2.0), ("canberra", "canberra", 2.0),
        ("cosine", "cosine", 2.0), ("correlation", "correlation", 2.0),
        ("jensenshannon", "jensenshannon", 2.0),
    ]:
        cols.append(F.when(ok, distance(metric, a, b, DIM, p)).alias(name))
    return pairs.select("probe_id", "centroid_id", *cols)


def probe_centroid_kernels(spark: SparkSession, folder: str) -> DataFrame:
    """Linear, polynomial, RBF and tanh kernels between probes and centroids."""
    pairs = _probe_centroid_pairs(spark, folder)
    ok = valid_vector("coords", DIM)
    a, b = F.col("coords"), F.col("center")
    return pairs.select(
        "probe_id",
        "centroid_id",
        *[F.when(ok, kernel(k, a, b, DIM)).alias(k) for k in ("linear", "polynomial", "rbf", "tanh")],
    )
