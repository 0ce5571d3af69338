"""Approximate nearest neighbours: a graph built by NN-descent, searched greedily.

Neighbours of neighbours are likely neighbours. Each round joins every vector to
the lists it is on and compares the members of each list with each other; a pair
stays if it beats the farthest neighbour one of them has. Queries start at their own
node and at spread entry points and walk the graph to ever nearer vectors.

Equal vectors are one node, so a vector that many rows share costs no more than
one; its smallest ids are kept for the answers. Long lists are dealt over several
groups, each with the node's own neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from ..session import materialize

GROUP = 48


@F.arrow_udf(BinaryType())
def packed_vector(vector: pa.Array) -> pa.Array:
    """A vector as little-endian doubles; null if it is null, zero or holds a value that is no finite number."""
    out = []
    for v in vector:
        x = np.array(v.as_py() if v.is_valid else [], dtype=object)
        numbers = None if any(c is None for c in x) else x.astype("<f8") + 0.0
        out.append(numbers.tobytes() if numbers is not None and np.isfinite(numbers).all() and numbers.any() else None)
    return pa.array(out, pa.binary())


@F.arrow_udf(DoubleType())
def distance(a: pa.Array, b: pa.Array) -> pa.Array:
    """Euclidean distance of packed vectors; null for different lengths."""
    return pa.array(
        [float(np.sqrt(((np.frombuffer(x, "<f8") - np.frombuffer(y, "<f8")) ** 2).sum())) if len(x) == len(y) else None
         for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64(),
    )


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each ``src``; of a pair found again the older entry stays."""
    pairs = pairs.groupBy("src", "dst").agg(F.min("dist").alias("dist"), F.min("fresh").alias("fresh"))
    order = Window.partitionBy("src").orderBy("dist", "dst")
    return pairs.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= k).drop("nth")


def _compared(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within each group that beat the farthest neighbour of one of them; rows of a group follow one another."""
    held: list[dict] = []

    def pairs(rows: list[dict]) -> tuple[np.ndarray, ...]:
        ids = np.array([r["node"] for r in rows])
        size = max(len(r["vec"]) for r in rows)
        x = np.array([np.frombuffer(r["vec"].ljust(size, b"\0"), "<f8") for r in rows])
        length = np.array([len(r["vec"]) for r in rows])
        fresh = np.array([r["fresh"] for r in rows])
        square = (x**2).sum(axis=1)
        dist = np.sqrt(np.maximum(square[:, None] + square - 2 * x @ x.T, 0))
        near = dist < np.array([r["farthest"] for r in rows])[:, None]
        near &= (fresh[:, None] | fresh) & (ids[:, None] != ids) & (length[:, None] == length)
        a, b = np.nonzero(near)
        return ids[a], ids[b], dist[a, b]

    def batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["src", "dst", "dist"])

    for rows in groups:
        found = []
        for row in rows.to_pylist():
            if held and (row["list"], row["part"]) != (held[0]["list"], held[0]["part"]):
                found.append(pairs(held))
                held = []
            held.append(row)
        if found:
            yield batch(found)
    if held:
        yield batch([pairs(held)])


def _neighbours_in_order(vectors: DataFrame, k: int, projection: int, width: int) -> DataFrame:
    """First neighbours: vectors next to each other along a random direction, compared in blocks."""
    salt = np.random.default_rng(projection).integers(1 << 30)

    @F.arrow_udf(DoubleType())
    def along(vec: pa.Array) -> pa.Array:
        return pa.array([float(x @ np.random.default_rng(salt).normal(size=len(x))) for x in (np.frombuffer(v, "<f8") for v in vec.to_pylist())], pa.float64())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, width):
                part = batch.slice(at, width)
                ids, values = part.column(0).to_numpy(), part.column(1).to_pylist()
                size = max(map(len, values))
                x = np.array([np.frombuffer(v.ljust(size, b"\0"), "<f8") for v in values])
                length = np.array(list(map(len, values)))
                square = (x**2).sum(axis=1)
                dist = np.sqrt(np.maximum(square[:, None] + square - 2 * x @ x.T, 0))
                dist[(length[:, None] != length) | np.eye(len(x), dtype=bool)] = np.inf
                a, nth = np.nonzero(np.sort(dist, axis=1)[:, :k] < np.inf)
                b = np.argsort(dist, axis=1, kind="stable")[:, :k][a, nth]
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b]), pa.array(dist[a, b])], ["src", "dst", "dist"])

    ordered = vectors.withColumn("along", along("vec")).repartitionByRange("along").sortWithinPartitions("along")
    return ordered.select("node", "vec").mapInArrow(blocks, "src long, dst long, dist double")


def build_graph(vectors: DataFrame, k: int = 32, least_change: float = 0.01, starts: int = 3) -> DataFrame:
    """(src, dst, dist): about the ``k`` nearest other nodes of each node of ``vectors`` (node, vec).

    Rounds go on until fewer than ``least_change`` of all entries are new.
    """
    first = [_neighbours_in_order(vectors, k, s, 128) for s in range(starts)]
    pairs = first[0]
    for more in first[1:]:
        pairs = pairs.union(more)
    graph = materialize(_nearest(pairs.withColumn("fresh", F.lit(True)), k))
    while graph.filter("fresh").count() > least_change * graph.count():
        # Each node is on its own list, on those of its neighbours and of those that have it as neighbour.
        forward = graph.select(F.col("src").alias("list"), F.col("dst").alias("node"), "fresh")
        back = graph.select(F.col("dst").alias("list"), F.col("src").alias("node"), "fresh")
        parts = back.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / GROUP).cast("int").alias("parts"))
        dealt = back.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).drop("parts")
        own = forward.join(parts, "list", "left").select(
            "list", "node", "fresh", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
        )
        members = dealt.select("list", "part", "node", "fresh").union(own.select("list", "part", "node", "fresh"))
        members = members.groupBy("list", "part", "node").agg(F.max("fresh").alias("fresh"))
        farthest = graph.groupBy("src").agg(F.when(F.count(F.lit(1)) >= k, F.max("dist")).otherwise(F.lit(float("inf"))).alias("farthest"))
        known = vectors.join(farthest, vectors.node == farthest.src, "left").select(
            "node", "vec", F.coalesce("farthest", F.lit(float("inf"))).alias("farthest")
        )
        found = (
            members.join(known, "node").repartition("list", "part").sortWithinPartitions("list", "part", "node")
            .mapInArrow(_compared, "src long, dst long, dist double")
        )
        graph = materialize(_nearest(
            graph.withColumn("fresh", F.lit(False)).unionByName(found.withColumn("fresh", F.lit(True))), k
        ))
    return graph.drop("fresh")


def search_graph(graph: DataFrame, vectors: DataFrame, queries: DataFrame, k: int, beam: int, entries: int = 256) -> DataFrame:
    """(query, node, dist): the nearest nodes found for each row of ``queries`` (query, vec).

    Keeps the ``beam`` nearest nodes of each query and follows the edges of those
    not yet followed, both ways, until there are none. Every query starts at
    ``entries`` nodes, chosen by hash, and at the node with its own id, if there
    is one: from there its neighbours are near even if they lie far from all others.
    """
    edges = graph.select("src", "dst").union(graph.select(F.col("dst"), F.col("src"))).distinct().transform(materialize)
    start = vectors.orderBy(F.xxhash64("node"), "node").limit(entries).toArrow()
    places, ids = start.column("vec").to_pylist(), np.array(start.column("node").to_pylist(), np.int64)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for query, vec in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                same = [i for i, p in enumerate(places) if len(p) == len(vec)]
                if same:
                    x = np.array([np.frombuffer(places[i], "<f8") for i in same])
                    dist = np.sqrt(((x - np.frombuffer(vec, "<f8")) ** 2).sum(axis=1))
                    rows += [(query, int(ids[same[i]]), float(dist[i])) for i in np.argsort(dist, kind="stable")[:beam]]
            columns = zip(zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.int64(), pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["query", "node", "dist"])

    nearest = Window.partitionBy("query").orderBy("dist", "node")
    own = queries.join(vectors.select("node"), F.col("query") == F.col("node")).select("query", "node", F.lit(0.0).alias("dist"))
    found = queries.select("query", "vec").mapInArrow(enter, "query long, node long, dist double").union(own).distinct()
    found = found.withColumn("followed", F.lit(False)).transform(materialize)
    while not found.filter("not followed").isEmpty():
        ahead = found.filter("not followed").join(edges, found.node == edges.src).select("query", F.col("dst").alias("node")).distinct()
        ahead = ahead.join(found.select("query", "node"), ["query", "node"], "left_anti")
        ahead = ahead.join(vectors, "node").join(queries.select("query", F.col("vec").alias("asked")), "query")
        ahead = ahead.select("query", "node", distance("vec", "asked").alias("dist"), F.lit(False).alias("followed")).filter("dist is not null")
        found = found.withColumn("followed", F.lit(True)).unionByName(ahead)
        found = found.withColumn("nth", F.row_number().over(nearest)).filter(F.col("nth") <= max(beam, k)).drop("nth").transform(materialize)
    return found.drop("followed")


def nearest_neighbours(
    rows: DataFrame, is_query, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding", graph_k: int = 32, beam: int = 192,
) -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``k`` other rows near each row where ``is_query`` holds.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id. Null ids and vectors that are null, zero or not finite take no
    part; of a repeated id one row (the smallest vector) does.
    """
    valid = rows.select(
        F.col(vec_id).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asked"), packed_vector(vector).alias("vec")
    ).filter("id is not null and vec is not null").groupBy("id").agg(F.min("vec").alias("vec"), F.max("asked").alias("asked")).transform(materialize)
    # Spark keeps only the first rows of each group before it shuffles them.
    same = Window.partitionBy("vec").orderBy("id")
    members = valid.select("id", "vec").withColumn("nth", F.row_number().over(same)).filter(F.col("nth") <= k + 1).transform(materialize)
    vectors = members.filter("nth = 1").select(F.col("id").alias("node"), "vec").transform(materialize)
    copies = members.select("id", "vec").join(vectors, "vec").select("node", "id").transform(materialize)
    # Equal queries are answered once.
    asked = valid.filter("asked").select("id", "vec").join(vectors, "vec").select(F.col("id").alias("query_id"), F.col("node").alias("query"), "vec")
    asked = asked.transform(materialize)
    queries = asked.select("query", "vec").distinct().transform(materialize)
    found = search_graph(build_graph(vectors, graph_k), vectors, queries, k + 1, beam)
    order = Window.partitionBy("query").orderBy("dist", "id")
    near = found.join(copies, "node").withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= k + 1).select("query", "id", "dist")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("dist", "id"))
    return (
        asked.select("query_id", "query").join(near, "query").filter("id != query_id").withColumn("rank", rank)
        .filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("vec_id"), F.col("dist").alias("score"))
    )
