"""Graph building blocks on edge tables: connected components and dense numbering.

Connected components contract the graph round by round (hash-to-min with
pointer jumping): every vertex points at the smallest id among itself and
its neighbours, pointer jumping over that (vertex-sized) table sends each
vertex to the root of its pointer chain, and the edges are relabelled to
those roots, with self-loops and repeats dropped. Each group that collapses
into one root is connected, so components are preserved; dense groups
collapse in the first round, and the edge table shrinks every round until
it is empty. Every intermediate table is written and read back, so lineage
stays one step long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, scratch_dir


def _jump(ptr: DataFrame) -> DataFrame:
    """Follow (v, p) pointers to their roots; pointers only ever decrease."""
    while True:
        nxt = ptr.alias("x").join(ptr.alias("y"), F.col("x.p") == F.col("y.v"), "left").select(
            F.col("x.v").alias("v"),
            F.coalesce(F.col("y.p"), F.col("x.p")).alias("p"),
            (F.coalesce(F.col("y.p"), F.col("x.p")) != F.col("x.p")).alias("moved"),
        ).transform(materialize)
        ptr = nxt.select("v", "p")
        if nxt.filter("moved").isEmpty():
            return ptr


def connected_components(vertices: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, component) with component = smallest vertex id of its component.

    ``vertices`` has column ``id_col``; ``edges`` has ``src`` and ``dst``
    (either direction suffices).
    """
    scratch_dir(vertices.sparkSession)
    e = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).filter(
        F.col("a") != F.col("b")
    ).distinct().transform(materialize)
    maps = []
    while not e.isEmpty():
        # With a < b on every edge, the smallest closed neighbour of b is at
        # most a; a vertex that is only ever a smaller end keeps itself.
        ptr = e.groupBy(F.col("b").alias("v")).agg(F.min("a").alias("p")).transform(materialize)
        ptr = _jump(ptr)
        maps.append(ptr)
        pa = ptr.select(F.col("v").alias("a"), F.col("p").alias("pa"))
        pb = ptr.select(F.col("v").alias("b"), F.col("p").alias("pb"))
        ra = F.coalesce(F.col("pa"), F.col("a"))
        rb = F.coalesce(F.col("pb"), F.col("b"))
        e = e.join(pa, "a", "left").join(pb, "b", "left").select(
            F.least(ra, rb).alias("a"), F.greatest(ra, rb).alias("b")
        ).filter(F.col("a") != F.col("b")).distinct().transform(materialize)
    labels = vertices.select(F.col(id_col).alias("id")).distinct().withColumn("label", F.col("id"))
    for ptr in maps:
        labels = labels.join(ptr, labels.label == ptr.v, "left").select(
            "id", F.coalesce(F.col("p"), F.col("label")).alias("label")
        ).transform(materialize)
    return labels.withColumnRenamed("id", id_col).withColumnRenamed("label", "component")


def dense_index(df: DataFrame, order_col: str, out_col: str = "index") -> DataFrame:
    """Attach 0, 1, 2, ... in ``order_col`` order without a single-task window.

    Rows are range-partitioned and checkpointed; per-partition counts (one
    row per partition) give each partition's offset, and a window within each
    partition numbers its rows.
    """
    spark = df.sparkSession
    scratch_dir(spark)
    parts = max(1, spark.sparkContext.defaultParallelism)
    ranged = (
        df.repartitionByRange(parts, order_col)
        .withColumn("_part", F.spark_partition_id())
        .transform(materialize)
    )
    counts = sorted((r["_part"], r["n"]) for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = {}, 0
    for p, n in counts:
        offsets[p] = total
        total += n
    if not offsets:
        return ranged.drop("_part").withColumn(out_col, F.lit(None).cast("long"))
    mapping = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    w = Window.partitionBy("_part").orderBy(order_col)
    return ranged.withColumn(
        out_col, (F.row_number().over(w) - 1 + F.element_at(mapping, F.col("_part"))).cast("long")
    ).drop("_part")
