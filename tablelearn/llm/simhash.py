"""SimHash near-duplicates through an inverted index of positional bytes.

Fingerprints that differ in at most ``k`` bits differ in at most ``k`` of their
eight bytes, so they share at least ``8 - k`` bytes at the same positions. The
index posts every fingerprint under each choice of so many positional bytes;
fingerprints that share fewer never meet. Within one posting list only the
other bytes are left to compare, and a list gives links that connect it, at most
one for each fingerprint, however many pairs are near each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..operators.graph import connected_components
from ..session import materialize
from .batches import bound_batches

SEED = 42
BYTES = 8


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority of the bits of all word shingles' XXH64; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, runs)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[start : start + 65536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_udf(shingle: int):
    @F.arrow_udf(LongType())
    def fingerprints(text: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in text], np.uint64).view(np.int64))

    return fingerprints


def nearby(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of ``prints`` (distinct) that lie within ``max_bits``, through any number of steps.

    Takes the members one after another as centres: what is near a centre joins
    its group, so each member is linked once.
    """
    group = np.arange(len(prints))
    ends = []
    for at in range(len(prints) - 1):
        near = at + 1 + np.flatnonzero(np.bitwise_count(prints[at + 1 :] ^ prints[at]) <= max_bits)
        for other in np.unique(group[near]):
            if other != group[at]:
                ends.append((at, near[group[near] == other][0]))
                group[group == other] = group[at]
    pairs = np.array(ends, np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each posting list; the rows of a list follow one another."""
    held: list[np.ndarray] = []

    def linked(lists: np.ndarray) -> pa.RecordBatch:
        start = np.flatnonzero(np.r_[True, (lists[1:, :2] != lists[:-1, :2]).any(axis=1)]) if len(lists) else np.array([], int)
        size = np.diff(np.r_[start, len(lists)])
        prints = lists[:, 2].view(np.uint64)
        two = start[size == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
        found = [(prints[two], prints[two + 1])]
        found += [nearby(prints[s : s + n], max_bits) for s, n in zip(start[size > 2], size[size > 2])]
        src, dst = (np.concatenate(side).view(np.int64) for side in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    for batch in batches:
        rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
        if not len(rows):
            continue
        # The last list of a batch may go on in the next one.
        cut = len(rows) - int(np.argmin(np.r_[(rows[::-1, :2] == rows[-1, :2]).all(axis=1), False]))
        if cut == 0 and (not held or (held[-1][-1, :2] == rows[-1, :2]).all()):
            held.append(rows)
            continue
        yield linked(np.concatenate([*held, rows[:cut]]))
        held = [rows[cut:]]
    if held:
        yield linked(np.concatenate(held))


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst) links that connect the distinct fingerprints of column ``print`` within ``max_bits`` bits."""
    if not 0 <= max_bits < BYTES:
        raise ValueError("max_bits must lie between 0 and 7")
    masks = [sum(0xFF << 8 * i for i in chosen) for chosen in combinations(range(BYTES), BYTES - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    posted = prints.select("print", F.posexplode(F.array(*map(F.lit, signed)))).select(
        F.col("pos").cast("long").alias("pos"), F.col("print").bitwiseAND(F.col("col")).alias("shared"), "print"
    )
    return posted.repartition("pos", "shared").sortWithinPartitions("pos", "shared", "print").mapInArrow(
        lambda batches: _links(batches, max_bits), "src long, dst long"
    )


def _components(marked: DataFrame, max_bits: int) -> DataFrame:
    """(print, smallest, component) of each fingerprint of ``marked`` (doc_id, print): its smallest id and its group."""
    groups = marked.groupBy("print").agg(F.min("doc_id").alias("smallest")).transform(materialize)
    links = near_links(groups, max_bits).distinct().transform(materialize)
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    roots = connected_components(ends, links).withColumnRenamed("id", "print")
    # Fingerprints without a near one are their own component.
    return groups.join(roots, "print", "left").withColumn("component", F.coalesce("component", "print"))


def one_of_each_group(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """The row of ``docs`` with the smallest id of each near-duplicate group; null ids come last.

    Ids may be null or repeated: a row is told by its id and text, so different
    texts under one id stay if they are in different groups.
    """
    bound_batches(docs.sparkSession)
    digest = F.coalesce(F.md5(F.col(text).cast("string")), F.lit(""))
    marked = docs.select(
        F.col(doc_id).alias("doc_id"), digest.alias("digest"), fingerprint_udf(shingle)(F.col(text).cast("string")).alias("print")
    ).transform(materialize)
    row = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"))
    kept = marked.join(_components(marked, max_bits).select("print", "component"), "print").groupBy("component").agg(F.min(row).alias("row"))
    found = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("id"), digest.alias("digest")).join(
        kept.select("row.*"), F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))
    )
    return found.dropDuplicates(["id", "digest"]).select("doc.*")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over fingerprints
    within ``max_bits`` bits; null ids only stand for a group of null ids. Texts
    without words have fingerprint 0 and are linked like others.
    """
    bound_batches(docs.sparkSession)
    marked = docs.select(
        F.col(doc_id).alias("doc_id"), fingerprint_udf(shingle)(F.col(text).cast("string")).alias("print")
    ).transform(materialize)
    placed = _components(marked, max_bits)
    least = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = placed.join(least, "component").select("print", "component_id").transform(materialize)
    return marked.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
