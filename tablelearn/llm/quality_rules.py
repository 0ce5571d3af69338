"""Quality rules on compressibility: text that repeats itself compresses too well, noise too badly.

The zstandard ratio (bytes before / after) of the whole text and of its fixed
chunks must be usual for its length. Ordinary prose of one length compresses
almost alike, but how well depends on the language, so what is usual is learned
from all documents: the median ratio at each length, and how far the middle half
of the documents lies from it. Wide fixed bands hold for any text, also where
too few documents show what is usual.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from .batches import bound_batches

#: Up to so many bytes: lowest and highest ratio of ordinary prose, with room on both sides.
BANDS = ((256, 0.9, 2.6), (1024, 1.15, 3.2), (4096, 1.3, 3.8), (1 << 62, 1.4, 5.0))
CHUNK_BYTES = 4096
SYMBOLS = "#*$%&|<>"
LEVEL = 3
LEAST_WORDS = 50
#: Steps of an octave in which sizes and ratios are counted.
SIZE_STEPS, RATIO_STEPS = 8, 256

MEASURES = StructType(
    [StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [StructField("ratio", DoubleType()), StructField("odd_chunks", DoubleType())]
    + [StructField(n, BooleanType()) for n in ("base_failed", "kept")]
)


def repeated_words(words: Sequence[bytes], window: int = 3) -> int:
    """Words inside windows of ``window`` words that the text holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    covered = bytearray(len(words))
    mark = b"\1" * window
    for at, found in enumerate(windows):
        before = first.setdefault(found, at)
        if before != at:
            covered[before : before + window] = covered[at : at + window] = mark
    return covered.count(1)


def _quantile(values: np.ndarray, n: np.ndarray, share: float) -> float:
    order = np.argsort(values, kind="stable")
    return float(values[order][np.searchsorted(np.cumsum(n[order]), share * n.sum())])


class UsualRatios:
    """Which ratios are usual for a size, from counts of documents (log2 size, log2 ratio, documents).

    A ratio is unusual if it lies more than ``below`` or ``above`` times the
    interquartile range outside the quartiles, taken around the median for the
    size. Noise lies far below prose, and languages with many rare words a little;
    lists and symbols lie just above it. Chunks of one text differ more than
    texts do, so for them ``below`` holds on both sides. Each median stands for
    ``least`` documents or more within half an octave or more.
    """

    def __init__(self, counts: Iterable[tuple[float, float, int]] = (), least: int = 50, below: float = 3.0, above: float = 1.5):
        size, ratio, n = np.array(sorted(counts), float).reshape(-1, 3).T
        knots, start = [], 0
        for end in range(1, len(size) + 1):
            if end < len(size) and size[end] == size[end - 1]:
                continue
            part = slice(start, end)
            if n[part].sum() >= least and size[end - 1] - size[start] >= 0.5 - 1 / SIZE_STEPS:
                knots.append((np.average(size[part], weights=n[part]), _quantile(ratio[part], n[part], 0.5)))
                start = end
        self.sizes, self.medians = np.array(knots).reshape(-1, 2).T
        self.low, self.high, self.chunk_high = -math.inf, math.inf, math.inf
        if len(knots) > 1:
            # The outer medians go on for an octave as they rise between the last two.
            ends = [(x + step, y + step * (y - b) / (x - a)) for (x, y), (a, b), step in ((knots[0], knots[1], -1), (knots[-1], knots[-2], 1))]
            self.sizes, self.medians = np.array([ends[0], *knots, ends[1]]).T
            inside = (size >= self.sizes[0]) & (size <= self.sizes[-1])
            off = (ratio - np.interp(size, self.sizes, self.medians))[inside]
            first, third = (_quantile(off, n[inside], share) for share in (0.25, 0.75))
            self.low, self.high = first - below * (third - first), third + above * (third - first)
            self.chunk_high = third + below * (third - first)

    def holds(self, size: int, ratio: float, chunk: bool = False) -> bool:
        _, low, high = next(b for b in BANDS if size <= b[0])
        if not low <= ratio <= high:
            return False
        at = math.log2(size)
        if len(self.sizes) < 2 or not self.sizes[0] <= at <= self.sizes[-1]:
            return True
        off = math.log2(ratio) - np.interp(at, self.sizes, self.medians)
        return bool(self.low <= off <= (self.chunk_high if chunk else self.high))


def measure(text: str | None, compressor: zstandard.ZstdCompressor, usual: UsualRatios, odd_share: float = 0.2) -> tuple:
    """The measures and verdict of one text, in the order of ``MEASURES``."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    white = sum(map(data.count, (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r")))
    repeats = repeated_words(words)
    failed = len(words) < LEAST_WORDS or 100 * repeats > 50 * len(words)
    ratio, odd = 0.0, 0.0
    if data:
        ratio = len(data) / len(compressor.compress(data))
        # A short last piece goes with the chunk before it.
        cuts = [*range(0, max(1, len(data) - CHUNK_BYTES // 2), CHUNK_BYTES), len(data)]
        chunks = [data[a:b] for a, b in zip(cuts, cuts[1:])]
        bad = sum(not usual.holds(len(c), len(c) / len(compressor.compress(c)), chunk=True) for c in chunks)
        odd = bad / len(chunks)
    kept = not failed and usual.holds(len(data), ratio) and odd < odd_share
    return (
        len(words), len(text or "") - white, sum(map(data.count, SYMBOLS.encode())),
        len(lines) - len(set(lines)), repeats, ratio, odd, failed, kept,
    )


def text_measures(usual: UsualRatios):
    @F.arrow_udf(MEASURES)
    def measures(text: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        rows = [measure(t.as_py(), compressor, usual) for t in text]
        columns = zip(*rows) if rows else [[] for _ in MEASURES]
        types = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()] * 2
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], MEASURES.names)

    return measures


@F.arrow_udf(StructType([StructField(n, LongType()) for n in ("size", "ratio")]))
def size_and_ratio(text: pa.Array) -> pa.Array:
    """Steps of size and ratio of each text; null for texts with too few words to be kept."""
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    found = []
    for t in text:
        data = (t.as_py() or "").encode()
        if len(data.split(None, LEAST_WORDS)) < LEAST_WORDS:
            found.append((None, None))
        else:
            ratio = len(data) / len(compressor.compress(data))
            found.append((round(SIZE_STEPS * math.log2(len(data))), round(RATIO_STEPS * math.log2(ratio))))
    sizes, ratios = zip(*found) if found else ((), ())
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ratios, pa.int64())], ["size", "ratio"])


def learn(docs: DataFrame, text: str = "text") -> UsualRatios:
    """The usual ratios of all texts of ``docs``; copies of a text count once."""
    bound_batches(docs.sparkSession)
    text = F.col(text).cast("string")
    each = docs.select(F.xxhash64(text).alias("digest"), size_and_ratio(text).alias("m")).select("digest", "m.*")
    # Nulls are left out here, as Spark would run the function twice to filter by its result.
    counts = each.distinct().groupBy("size", "ratio").count().collect()
    return UsualRatios((r["size"] / SIZE_STEPS, r["ratio"] / RATIO_STEPS, r["count"]) for r in counts if r["size"] is not None)


def with_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``MEASURES``, which replace columns of the same name.

    Null text counts as empty. A text fails the base rule with fewer than 50
    words or more than half of them in repeated three-word windows; ``kept``
    also asks for usual ratios of the whole text and of over four fifths of its chunks.
    """
    measures = text_measures(learn(docs, text))
    row = docs.select(F.struct("*").alias("row"), measures(F.col(text).cast("string")).alias("m"))
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in MEASURES.names]
    return row.select(*kept, *(F.col("m").getField(n).alias(n) for n in MEASURES.names))
