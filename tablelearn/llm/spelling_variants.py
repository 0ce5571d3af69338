"""Group spelling variants: words one edit apart, the rare ones led back to a common one.

Words near each other are found by generating their edits. A Bloom filter of the
vocabulary, one for each word length, is broadcast and probed with every edit of
every word; only edits that it may hold are shuffled, and an exact join with the
vocabulary drops the false ones. The filter is blocked: a key's bits lie in one
64-bit block. Its size is bounded, so with a very large vocabulary more false
edits reach the join, but no true one is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Blocks of a Bloom filter that one task fills: 512 KB.
SEGMENT = 1 << 16
#: Words for each 64-bit block while the filter is below its largest size.
WORDS_PER_BLOCK = 4
BITS_PER_WORD = 5
#: Blocks of the smallest filter: with few words of a length, nearly no edit is taken for one.
LEAST_BLOCKS = 64
#: Words that are probed together, if that many follow each other.
TOGETHER = 20_000


def letter_runs(docs: DataFrame, min_length: int) -> DataFrame:
    """Every run of at least ``min_length`` letters in ``text``, A-Z in lower case, as ``doc_id`` and ``word``.

    A null text has no runs.
    """
    run = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0)))
    word = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", UPPER, LOWER)).otherwise(F.col("run"))
    return docs.select("doc_id", run.alias("run")).select("doc_id", word.alias("word"))


def vocabulary(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """Distinct words of at least ``min_length`` letters with their number ``n`` of occurrences, at least ``min_count``."""
    long_enough = words.filter(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all bits."""
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return keys ^ (keys >> np.uint64(33))


def _letter_values(codes: np.ndarray) -> np.ndarray:
    return _mixed(codes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def _weights(length: int) -> np.ndarray:
    """Weight of a letter's value by its position; odd, so that no value is lost."""
    return np.cumprod(np.full(length, 0x5851F42D4C957F2D, np.uint64), dtype=np.uint64)


def _letters(words: list[str], length: int) -> np.ndarray:
    """Code points of equally long words, one row a word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def _blocks(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits in it of each key."""
    keys = _mixed(keys)
    block = ((keys >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    bits = np.zeros_like(keys)
    for i in range(BITS_PER_WORD):
        bits |= np.uint64(1) << ((keys >> np.uint64(6 * i)) & np.uint64(63))
    return block.astype(np.int64), bits


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """Words of equal length with their counts, from about ``TOGETHER`` rows at a time."""

    def grouped(table: pa.Table) -> Iterator[tuple[int, list[str], np.ndarray]]:
        words, counts = table["word"].to_pylist(), table["n"].to_numpy()
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            yield int(length), [words[i] for i in rows], counts[rows]

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= TOGETHER:
            yield from grouped(pa.Table.from_batches(waiting))
            waiting = []
    if waiting:
        yield from grouped(pa.Table.from_batches(waiting))


def bloom_filters(words: DataFrame, max_bytes: int = 1 << 28) -> dict[int, np.ndarray]:
    """Blocked Bloom filters of the words, by length; at most about ``max_bytes`` together.

    Executors fill segments of 512 KB; the driver only lays them side by side.
    """
    counts = {row["length"]: row["n"] for row in words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    fewer = max(1.0, 8 * sum(counts.values()) / WORDS_PER_BLOCK / max_bytes)
    sizes = {length: max(LEAST_BLOCKS, int(n / WORDS_PER_BLOCK / fewer)) for length, n in counts.items()}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, some, _ in _by_length(batches):
            keys = (_letter_values(_letters(some, length)) * _weights(length)).sum(axis=1, dtype=np.uint64)
            block, bits = _blocks(keys, sizes[length])
            columns = {"length": np.full(len(some), length), "segment": block // SEGMENT, "block": block % SEGMENT, "bits": bits.view(np.int64)}
            yield pa.RecordBatch.from_pydict(columns)

    def filled(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        segment = np.zeros(min(SEGMENT, sizes[int(key[0])] - int(key[1]) * SEGMENT), np.uint64)
        np.bitwise_or.at(segment, rows["block"].to_numpy(), rows["bits"].to_numpy().view(np.uint64))
        return pd.DataFrame({"length": [key[0]], "segment": [key[1]], "filled": [segment.tobytes()]})

    bits = words.select("word", "n").mapInArrow(placed, "length long, segment long, block long, bits long")
    bits = bits.groupBy("length", "segment", "block").agg(F.bit_or("bits").alias("bits"))
    segments = bits.groupBy("length", "segment").applyInPandas(filled, "length long, segment long, filled binary")
    filters = {length: np.zeros(size, np.uint64) for length, size in sizes.items()}
    for row in segments.toLocalIterator():
        part = np.frombuffer(row["filled"], np.uint64)
        filters[row["length"]][row["segment"] * SEGMENT :][: len(part)] = part
    return filters


def _edits(letters: np.ndarray, alphabet: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Edits of equally long words that the filters may hold: word's row, position, new letter (0: left out).

    A letter is only replaced by a later one of the alphabet and none is added:
    the other word of each pair yields the same pair by its own edits.
    """
    length = letters.shape[1]
    weights, values = _weights(length), _letter_values(letters)
    weighted = values * weights
    whole = weighted.sum(axis=1, dtype=np.uint64)
    if length in filters:
        for letter in alphabet:
            row, at = np.nonzero(letters < letter)
            keys = whole[row] + (_letter_values(np.array([letter])) - values[row, at]) * weights[at]
            block, bits = _blocks(keys, len(filters[length]))
            found = filters[length][block] & bits == bits
            yield row[found], at[found], np.full(found.sum(), letter, np.uint32)
    if length - 1 in filters:
        ahead = np.zeros_like(weighted)
        ahead[:, 1:] = np.cumsum(weighted, axis=1, dtype=np.uint64)[:, :-1]
        moved = values[:, 1:] * weights[:-1]
        behind = np.zeros_like(weighted)
        behind[:, :-1] = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
        block, bits = _blocks((ahead + behind).ravel(), len(filters[length - 1]))
        row, at = np.divmod(np.flatnonzero(filters[length - 1][block] & bits == bits), length)
        # Leaving out either of two equal neighbours gives the same word.
        once = (at == 0) | (letters[row, at] != letters[row, at - 1])
        yield row[once], at[once], np.zeros(once.sum(), np.uint32)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n) that differ by one letter added, left out or replaced.

    Both directions: word, near, near_n.
    """
    spark = words.sparkSession
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(row["letter"]) for row in letters if row["letter"]), np.uint32)
    shared = spark.sparkContext.broadcast(bloom_filters(words))

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, all_words, counts in _by_length(batches):
            step = max(1, 200_000 // length)
            for start in range(0, len(all_words), step):
                some = all_words[start : start + step]
                for row, at, letter in _edits(_letters(some, length), alphabet, shared.value):
                    edits = zip(row.tolist(), at.tolist(), letter.tolist())
                    edited = [some[i][:j] + (chr(c) if c else "") + some[i][j + 1 :] for i, j, c in edits]
                    near = pa.array([some[i] for i in row.tolist()], pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array(edited, pa.string()), near, pa.array(counts[start + row])], ["edit", "near", "near_n"])

    maybe = words.select("word", "n").mapInArrow(probed, "edit string, near string, near_n long")
    pairs = maybe.join(words.select("word", "n"), F.col("edit") == F.col("word"))
    both = F.array(
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form of every word that has one, by joins that double the distance each time."""
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        step = reached.join(further, F.col("root") == F.col("_at"), "left")
        step = materialize(step.select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        reached = step.drop("moved")
        if step.filter("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word with its more common form and the root that its forms lead to.

    ``words`` holds distinct words and their counts ``n``. A word's ``form`` is
    the most frequent word near it (of equals the first in code-point order) if
    that is at least ``ratio`` (above 1) times as frequent; ``root`` is the last of the
    forms, or the word itself. ``n_near`` counts the words near it. Without words
    the result is empty.
    """
    words = materialize(words.select("word", "n"))
    near = near_words(words).groupBy(F.col("word").alias("_word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    common = -F.col("best.less") >= ratio * F.col("n")
    found = materialize(
        words.join(near, F.col("word") == F.col("_word"), "left").select(
            "word",
            F.when(common, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(found.filter("form IS NOT NULL")).withColumnRenamed("word", "_word")
    rooted = found.join(roots, F.col("word") == F.col("_word"), "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
