"""Packing token sequences into fixed lengths as a cutting-stock problem.

Full blocks of a document are sequences of their own. The tails left over are
counted by length, and a linear program over patterns (sets of lengths that
fill a sequence exactly) packs as many of them whole as it can. Patterns are
generated as needed: a knapsack over the current prices finds those that
improve the program. Pattern counts are rounded down; documents take their
places by their rank among tails of the same length. What no pattern takes is
laid end to end and cut at the sequence borders, so only the last sequence is
padded.

The histogram has one count per length, whatever the size of the input, and so
has the program on the driver. Ranks come from counts per task and length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .batches import bound_batches
from .bpe import SPLIT_PATTERN, Encoder, ranks_from_tokenizer_json


def cheapest_fillings(price: np.ndarray, size: int, wanted: int = 40) -> list[np.ndarray]:
    """Knapsack by dynamic programming: cheap sets of lengths that add up to ``size``.

    ``price[i]`` is the price of length ``i``, infinite where none is left. Gives
    the cheapest set, and the cheapest ones that hold each of several lengths.
    """
    best = np.full(size + 1, np.inf)
    best[0] = 0
    took = np.zeros(size + 1, int)
    for fill in range(1, size + 1):
        cost = price[1 : min(fill, len(price) - 1) + 1]
        total = cost + best[fill - len(cost) : fill][::-1]
        at = int(total.argmin())
        best[fill], took[fill] = total[at], at + 1
    lengths = np.arange(1, min(size, len(price) - 1) + 1)
    with_one = price[lengths] + best[size - lengths]
    fillings = {}
    for length in lengths[np.argsort(with_one, kind="stable")[:wanted]]:
        if not np.isfinite(price[length] + best[size - length]):
            break
        filling = np.zeros(len(price))
        filling[length] += 1
        rest = size - length
        while rest:
            filling[took[rest]] += 1
            rest -= took[rest]
        fillings[filling.tobytes()] = filling
    return list(fillings.values())


def packing_patterns(counts: np.ndarray, size: int, gap: float = 0.03) -> list[tuple[np.ndarray, int]]:
    """(pattern, times) that fill sequences of ``size`` exactly from ``counts[length]`` tails.

    Solves max sum(x) with sum(pattern * x) <= counts by the revised simplex
    method, up to ``gap`` below the bound that the prices or the tokens set, or until
    twenty rounds of new patterns gain less than a tenth of that.
    """
    held = np.flatnonzero(counts)
    if not len(held):
        return []
    # Tiny different amounts keep equal ratios from stalling the method.
    amount = counts[held] * (1 + 1e-7 * np.linspace(0, 1, len(held)))
    bound = (counts * np.arange(len(counts))).sum() / size
    inverse, gains = np.eye(len(held)), np.zeros(len(held))
    basis: list[np.ndarray | None] = [None] * len(held)
    pool = np.zeros((0, len(held)))
    # Start from pairs that fill a sequence; the rarer length of a pair sets how many there are.
    row_of = {int(length): row for row, length in enumerate(held)}
    for length, row in row_of.items():
        other = row_of.get(size - length)
        if other is None or (amount[row], row) > (amount[other], other):
            continue
        basis[row], gains[row] = np.eye(1, len(held), row)[0] + np.eye(1, len(held), other)[0], 1.0
        if other == row:
            inverse[row, row] = 0.5
        else:
            inverse[other, row] = -1.0
    total, amount = amount, inverse @ amount
    reached: list[float] = []
    while gains @ amount < (1 - gap) * bound:
        price = gains @ inverse
        profit = 1 - pool @ price
        slack = int(price.argmin())
        if not len(pool) or max(profit.max(), -price[slack]) < 1e-7:
            reached.append(gains @ amount)
            if len(reached) > 20 and reached[-1] < (1 + gap / 10) * reached[-21]:
                break
            full = np.full(len(counts), np.inf)
            full[held] = np.maximum(price, 0) + 1e-9
            new = [p[held] for p in cheapest_fillings(full, size)]
            if new and min(p @ full[held] for p in new) > 0:
                # Prices scaled so that no filling costs less than 1 limit what any solution can reach.
                bound = min(bound, full[held] @ total / min(p @ full[held] for p in new))
            new = [p for p in new if 1 - p @ price > 1e-6]
            if not new:
                break
            pool = np.array(new)
            profit = 1 - pool @ price
        if -price[slack] > profit.max():
            column, gain, entering = np.eye(1, len(held), slack)[0], 0.0, None
        else:
            entering = pool[int(profit.argmax())]
            column, gain = entering, 1.0
        change = inverse @ column
        ratio = np.full(len(held), np.inf)
        np.divide(amount, change, out=ratio, where=change > 1e-9)
        leaving = int(ratio.argmin())
        step = ratio[leaving]
        amount = np.maximum(amount - step * change, 0)
        amount[leaving] = step
        row = inverse[leaving] / change[leaving]
        touched, used = np.flatnonzero(change), np.flatnonzero(row)
        inverse[touched[:, None], used] -= np.outer(change[touched], row[used])
        inverse[leaving] = row
        basis[leaving], gains[leaving] = entering, gain
    patterns, left = [], counts.copy()
    for used, times in zip(basis, amount):
        if used is None:
            continue
        pattern = np.zeros(len(counts), int)
        pattern[held] = used.astype(int)
        some = pattern > 0
        times = min(int(times + 1e-6), int((left[some] // pattern[some]).min()))
        if times:
            left -= times * pattern
            patterns.append((pattern, times))
    return patterns


class Plan:
    """Where the piece of a given length and rank goes; a few arrays whose size the length bounds."""

    def __init__(self, counts: np.ndarray, size: int):
        self.size = size
        tails = counts.copy()
        tails[size] = 0
        taken = np.zeros(size + 1, int)
        rows = []
        sequence = 0
        for pattern, times in packing_patterns(tails, size):
            offset = 0
            for length in np.flatnonzero(pattern)[::-1]:
                copies = pattern[length]
                rows.append((length, taken[length], sequence, copies, offset))
                taken[length] += copies * times
                offset += copies * length
            sequence += times
        rows.append((size, 0, sequence, 1, 0))
        self.first_cut = sequence + int(counts[size])
        laid = 0
        for length in np.flatnonzero(tails - taken)[::-1]:
            # No copies: laid end to end from here on.
            rows.append((length, taken[length], 0, 0, laid))
            laid += int(tails[length] - taken[length]) * int(length)
        self.length, self.rank, self.sequence, self.copies, self.offset = np.array(sorted(rows), np.int64).T
        self.key = self.length << 44 | self.rank

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece; a piece may reach past its sequence's end into the next one."""
        at = np.searchsorted(self.key, length << 44 | rank, side="right") - 1
        nth, copies = rank - self.rank[at], np.maximum(self.copies[at], 1)
        laid = self.offset[at] + nth * length
        cut = self.copies[at] == 0
        sequence = np.where(cut, self.first_cut + laid // self.size, self.sequence[at] + nth // copies)
        return sequence, np.where(cut, laid % self.size, self.offset[at] + nth % copies * length)


@lru_cache(maxsize=1)
def worker_tokenizer(vocabulary) -> Encoder:
    encoding = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
    return Encoder(encoding.encode_ordinary)


def _blocks(batches: Iterator[pa.RecordBatch], vocabulary, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Cut every document into blocks; ranks count the pieces of a length within the task."""
    encoder, task = worker_tokenizer(vocabulary), TaskContext.get().partitionId()
    seen = [0] * (size + 1)
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        rows: list[tuple] = []
        for doc, text in enumerate(batch.column(1)):
            ids = encoder.encode(text.as_py()) + end
            total = len(ids) // 4
            for start in range(0, total, size):
                part = ids[4 * start : 4 * (start + size)]
                length = len(part) // 4
                rows.append((doc, start, length, zlib.crc32(part), total, task, seen[length], part if length < size else None))
                seen[length] += 1
        if rows:
            doc, *columns = zip(*rows)
            types = [pa.int64()] * 6 + [pa.binary()]
            names = ["start", "length", "crc", "doc_tokens", "task", "nth", "ids"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", *names]
            )


def _placed(batches: Iterator[pa.RecordBatch], plan) -> Iterator[pa.RecordBatch]:
    """Give each piece its place; pieces across a border are cut there."""
    size = plan.value.size
    for batch in batches:
        start, length, crc, total, rank = (batch.column(c).to_numpy() for c in range(1, 6))
        if not len(start):
            continue
        sequence, offset = plan.value.places(length, rank)
        fits = np.minimum(length, size - offset)
        crc, rest, ids = crc.copy(), np.flatnonzero(fits < length), batch.column(6)
        second = []
        for row in rest:
            part = ids[int(row)].as_py()
            crc[row] = zlib.crc32(part[: 4 * fits[row]])
            second.append(zlib.crc32(part[4 * fits[row] :]))
        take = np.r_[np.arange(len(start)), rest]
        join = lambda a, b: pa.array(np.concatenate([a, np.asarray(b, np.int64)]))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(take)), join(start, (start + fits)[rest]), join(fits, (length - fits)[rest]),
                join(crc, second), pa.array(total[take]), join(sequence, sequence[rest] + 1), join(offset, 0 * rest),
            ],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
        )


def pack_documents(
    docs: DataFrame, tokenizer_json: str | None = None, size: int = 1024, end_id: int = 0,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per piece: its place in its document and in its sequence, and the CRC-32 of its ids.

    ``tokenizer_json`` is a byte-level BPE file (default: byte_bpe_50k.json in
    $TOKENIZER_DIR). Each document ends with ``end_id``; a null or empty text has
    only that. Each row counts as a document of its own, also under a repeated id.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    path = tokenizer_json or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = spark.sparkContext.broadcast(ranks_from_tokenizer_json(path))
    kind = docs.schema[doc_id].dataType.simpleString()
    pieces = docs.select(doc_id, F.col(text).cast("string")).mapInArrow(
        lambda batches: _blocks(batches, vocabulary, size, end_id),
        f"doc_id {kind}, start long, length long, crc long, doc_tokens long, task long, nth long, ids binary",
    ).transform(materialize)
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")).transform(materialize)
    histogram = np.zeros(size + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    plan = spark.sparkContext.broadcast(Plan(histogram, size))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return pieces.join(before, ["task", "length"]).select(
        "doc_id", "start", "length", "crc", "doc_tokens", (F.col("before") + F.col("nth")).alias("rank"), "ids"
    ).mapInArrow(
        lambda batches: _placed(batches, plan),
        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )
