"""Language spans of texts: scripts narrow the languages, Viterbi picks one per word.

Each word has a score per language, the sum of its character trigrams' log
probabilities. Languages that were hardly ever seen in the word's script are
left out. The best path through all words pays ``switch`` for each change of
language; its runs are the spans.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from .batches import bound_batches

#: First code points of ranges by script; a range ends where the next begins.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
)
UNKNOWN = "und"
SPAN = StructType([StructField("first_word", IntegerType()), StructField("n_words", IntegerType()), StructField("lang", StringType())])
RESULT = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("spans", ArrayType(SPAN))])


def letters_of(word: str) -> str:
    """The letters of a word in lower case."""
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


@lru_cache(maxsize=10_000)
def script_of(letter: str) -> str:
    point = ord(letter)
    return next(name for start, name in reversed(SCRIPTS) if start <= point)


def trigrams(letters: str) -> list[str]:
    framed = f" {letters} "
    return [framed[i : i + 3] for i in range(len(framed) - 2)]


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts by language; distinct words are taken apart once per flush."""
    words: defaultdict[str, Counter] = defaultdict(Counter)

    def counted() -> pa.RecordBatch:
        rows: list[tuple[str, str, int]] = []
        for lang, found in words.items():
            features: defaultdict[str, int] = defaultdict(int)
            for word, n in found.items():
                if letters := letters_of(word):
                    features["script " + script_of(letters[0])] += n
                    for gram in trigrams(letters):
                        features[gram] += n
            rows += [(lang, feature, n) for feature, n in features.items()]
        columns = zip(zip(*rows) if rows else [()] * 3, (pa.string(), pa.string(), pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["lang", "feature", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            words[lang.as_py()].update(text.as_py().split())
            if sum(map(len, words.values())) > 250_000:
                yield counted()
                words.clear()
    yield counted()


class Model:
    """Log probabilities of trigrams and the languages of each script."""

    def __init__(self, counts: dict[str, dict[str, int]], switch: float, least_script: float = 0.01):
        self.langs = sorted(counts)
        self.switch = switch
        grams = {f for c in counts.values() for f in c if len(f) == 3}
        # Row 0 is for trigrams and scripts never seen.
        self.gram = {g: at for at, g in enumerate(sorted(grams), 1)}
        self.scores = np.empty((len(grams) + 1, len(self.langs)))
        scripts = sorted({f for c in counts.values() for f in c if len(f) > 3})
        self.script = {f: at for at, f in enumerate(scripts, 1)}
        self.barred = np.zeros((len(scripts) + 1, len(self.langs)))
        for at, lang in enumerate(self.langs):
            found = counts[lang]
            total = math.log(sum(n for f, n in found.items() if len(f) == 3) + 0.5 * (len(grams) + 1))
            self.scores[:, at] = math.log(0.5) - total
            for gram, row in self.gram.items():
                self.scores[row, at] = math.log(found.get(gram, 0) + 0.5) - total
            letters = sum(found.get(f, 0) for f in scripts)
            for f, row in self.script.items():
                if found.get(f, 0) < least_script * letters:
                    self.barred[row, at] = -1e3
        self.row_of: dict[str, int] = {}
        self.clear()

    def clear(self) -> None:
        """Forget words; row 0 is for those without a letter, which fit any language."""
        self.row_of.clear()
        self.table = np.zeros((1, len(self.langs)))

    def add(self, words: set[str]) -> None:
        """Score words not seen before, all at once."""
        grams, starts, scripts, rows = [], [], [], len(self.table)
        for word in words:
            letters = letters_of(word)
            self.row_of[word] = rows + len(starts) if letters else 0
            if letters:
                starts.append(len(grams))
                scripts.append(self.script.get("script " + script_of(letters[0]), 0))
                grams += [self.gram.get(g, 0) for g in trigrams(letters)]
        if starts:
            scores = np.add.reduceat(self.scores[grams], starts, axis=0) + self.barred[scripts]
            self.table = np.concatenate([self.table, scores])

    def path(self, scores: np.ndarray) -> np.ndarray:
        """The language of each word on the best path."""
        best = int(scores.sum(axis=0).argmax())
        # No run of words gains more by another language than a switch costs: one language is the best path.
        ahead = np.cumsum(scores - scores[:, best : best + 1], axis=0)
        ahead = np.concatenate([np.zeros((1, scores.shape[1])), ahead])
        if (ahead - np.minimum.accumulate(ahead)).max() <= self.switch:
            return np.full(len(scores), best)
        total, came = [0.0] * scores.shape[1], []
        for score in scores.tolist():
            least = max(total) - self.switch
            top = total.index(max(total))
            came.append([at if t >= least else top for at, t in enumerate(total)])
            total = [max(t, least) + s for t, s in zip(total, score)]
        lang, path = total.index(max(total)), []
        for before in reversed(came):
            path.append(lang)
            lang = before[lang]
        return np.array(path[::-1])

    def label(self, texts: list[str | None]) -> list[tuple[str, float, list[dict]]]:
        split = [(text or "").split() for text in texts]
        if len(self.row_of) > 250_000:
            self.clear()
        if self.langs:
            self.add(set().union(*split) - self.row_of.keys())
        return [self._label(words) for words in split]

    def _label(self, words: list[str]) -> tuple[str, float, list[dict]]:
        rows = np.fromiter(map(self.row_of.__getitem__, words), np.int64, len(words)) if self.langs else np.array([], int)
        if not rows.any():
            return UNKNOWN, 0.0, []
        path = self.path(self.table[rows])
        share = np.bincount(path[rows > 0], minlength=len(self.langs)) / np.count_nonzero(rows)
        starts = np.flatnonzero(np.r_[True, path[1:] != path[:-1]])
        spans = [
            {"first_word": int(a), "n_words": int(n), "lang": self.langs[path[a]]}
            for a, n in zip(starts, np.diff(np.r_[starts, len(path)]))
        ]
        return self.langs[int(share.argmax())], float(share.max()), spans


@lru_cache(maxsize=1)
def _worker_model(model) -> Model:
    return Model(*model.value)


def learn(docs: DataFrame, lang: str = "lang", text: str = "text", least_share: float = 1e-6) -> dict[str, dict[str, int]]:
    """Trigram and script counts by language from all rows with both values.

    Trigrams below ``least_share`` of a language's are left out, which bounds the model.
    """
    counts = docs.select(F.col(lang).alias("lang"), F.col(text).cast("string").alias("text")).dropna().mapInArrow(
        _feature_counts, "lang string, feature string, n long"
    ).groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    found: dict[str, dict[str, int]] = {name: {} for name in totals}
    share = F.lit(None)
    for name, n in totals.items():
        share = F.when(F.col("lang") == name, F.lit(least_share * n)).otherwise(share)
    for r in counts.filter(F.col("n") >= share).toLocalIterator() if totals else ():
        found[r.lang][r.feature] = r.n
    counts.unpersist()
    return found


def with_language(docs: DataFrame, counts: dict[str, dict[str, int]], text: str = "text", switch: float = 15.0) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans``, which replace columns of these names.

    ``lang_pred`` has the most words with letters, ``score`` is their share. Texts
    without letters and null texts are ``und`` with score 0.
    """
    bound_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast((counts, switch))

    @F.arrow_udf(RESULT)
    def label(texts: pa.Array) -> pa.Array:
        found = _worker_model(model)
        lang, score, spans = zip(*found.label(texts.to_pylist())) if len(texts) else ((), (), ())
        kind = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("lang", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(spans, kind)], RESULT.names)

    row = docs.select(F.struct("*").alias("row"), label(F.col(text).cast("string")).alias("found"))
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in RESULT.names]
    return row.select(*kept, "found.*")
