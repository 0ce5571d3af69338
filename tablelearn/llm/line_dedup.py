"""Removal of passages repeated within or across documents, found by three-sentence windows.

Lines are split at sentence ends, as a line can be a whole paragraph, and every
three consecutive sentences are hashed. Of windows found more than once, the
first by document id and position stays. Later ones that touch or overlap are one
span, removed with the blank lines inside if it has three whole lines or 50 words;
shorter repeats are common phrases.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ..session import materialize
from .batches import bound_batches

WINDOW = 3
LEAST_WORDS = 50
SENTENCE_END = re.compile(rb"(?<=[.!?])([ \t]+)")
SPAN = StructType([StructField("first", IntegerType()), StructField("last", IntegerType())])
HASHED = StructType([*SPAN, StructField("high", LongType()), StructField("low", LongType())])


def pieces_of(data: bytes) -> list[list[bytes]]:
    """The sentences of each line, with the white space between them at every second place."""
    return [SENTENCE_END.split(line) for line in data.split(b"\n")]


def sentence_windows(text: str | None) -> list[tuple[int, int, bytes]]:
    """First and last sentence number and 128-bit hash of each window; white space at sentence ends is ignored."""
    found = [s.strip() for pieces in pieces_of((text or "").encode()) for s in pieces[::2] if s.strip()]
    groups = zip(*(found[i:] for i in range(WINDOW)))
    return [(at, at + WINDOW - 1, xxhash.xxh3_128_digest(b"\n".join(g))) for at, g in enumerate(groups)]


@F.arrow_udf(ArrayType(HASHED))
def hashed_windows(text: pa.Array) -> pa.Array:
    each = [sentence_windows(t.as_py()) for t in text]
    found = [w for windows in each for w in windows]
    halves = np.frombuffer(b"".join(w[2] for w in found), ">i8").astype("i8").reshape(-1, 2)
    values = pa.StructArray.from_arrays(
        [pa.array([w[0] for w in found], pa.int32()), pa.array([w[1] for w in found], pa.int32()),
         pa.array(halves[:, 0]), pa.array(halves[:, 1])],
        HASHED.names,
    )
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, each)]), pa.int32()), values)


def without_spans(text: str, spans: list[dict]) -> str:
    """``text`` without the windows ``spans`` that together make long passages; a line with nothing left goes whole."""
    lines = pieces_of(text.encode())
    places = [(at, i) for at, pieces in enumerate(lines) for i in range(0, len(pieces), 2) if pieces[i].strip()]
    in_line = Counter(at for at, _ in places)
    merged: list[list[tuple[int, int]]] = []
    end = -1
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if not merged or first > end + 1:
            merged.append([])
        merged[-1].append((first, last))
        end = last
    gone, blank = set(), set()
    for windows in merged:
        covered = places[windows[0][0] : windows[-1][1] + 1]
        whole = sum(n == in_line[at] for at, n in Counter(at for at, _ in covered).items())
        if whole >= WINDOW or sum(len(lines[at][i].split()) for at, i in covered) >= LEAST_WORDS:
            gone.update(covered)
            blank.update(at for a, b in windows for at in range(places[a][0], places[b][0]) if not in_line[at])
    left = []
    for at, pieces in enumerate(lines):
        cut = {i for i in range(0, len(pieces), 2) if (at, i) in gone}
        if at in blank or cut and len(cut) == in_line[at]:
            continue
        left.append(b"".join(p for i, p in enumerate(pieces) if i - i % 2 not in cut))
    return b"\n".join(left).decode()


@F.arrow_udf(StringType())
def remaining_text(text: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [without_spans(t.as_py(), s.as_py()) if s.is_valid and t.is_valid else t.as_py() for t, s in zip(text, spans)],
        pa.string(),
    )


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; other columns, null and short texts stay as they are.

    ``removed_lines`` (replaced if it exists) counts the lines cut whole. Rows alike in
    id and text are one document, so the first of its passages stays in each.
    """
    bound_batches(docs.sparkSession)
    keyed = docs.select(
        F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"),
        F.xxhash64(F.col(text).cast("string")).alias("digest"),
    )
    windows = keyed.select("id", "digest", F.explode(hashed_windows("text")).alias("w")).select("id", "digest", "w.*")
    place = F.struct("id", "digest", "first")
    # Sums on the map side keep a passage found everywhere small; written, so that the join can split it.
    repeated = (
        windows.groupBy("high", "low").agg(F.min(place).alias("keep"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1").drop("n").transform(materialize)
    )
    spans = (
        windows.join(repeated, ["high", "low"]).filter(place != F.col("keep"))
        .groupBy("id", "digest").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
        .select(F.col("id").alias("span_id"), F.col("digest").alias("span_digest"), "spans")
    )
    left = keyed.join(
        spans, F.col("id").eqNullSafe(F.col("span_id")) & (F.col("digest") == F.col("span_digest")), "left"
    ).select("row", "text", remaining_text("text", "spans").alias("left"))
    lines = lambda c: F.length(c) - F.length(F.replace(c, F.lit("\n"), F.lit(""))) + 1
    removed = F.when(F.col("left") == F.col("text"), 0).when(
        F.col("left") == "", lines(F.col("text"))
    ).otherwise(lines(F.col("text")) - lines(F.col("left")))
    columns = [
        F.col("left").alias(c) if c == text else F.col("row").getField(c).alias(c)
        for c in docs.columns if c.lower() != "removed_lines"
    ]
    return left.select(*columns, F.coalesce(removed, F.lit(0)).cast("int").alias("removed_lines"))
