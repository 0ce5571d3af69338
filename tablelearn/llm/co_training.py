"""Document quality by co-training: one classifier reads the text, one the page's metadata.

Both are logistic models over present features. In each round, each model scores
all unlabelled documents on Spark, and the other one learns from those that it is
surest about too. At the end both are calibrated on labelled rows that neither
learned from, and a last logistic model combines them.

Models are fitted on the driver, on at most ``sample`` labelled rows (by hash of
their id) and ``exchanged`` pseudo-labels per round, view and class.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from ..session import materialize
from .batches import bound_batches

BUCKETS = (1 << 22) - 1
PUNCTUATION = b".,;:!?\"'()[]{}*#$%&|<>-_"
SCORES = StructType([StructField(n, DoubleType()) for n in ("text_score", "page_score", "quality_score")])


def shape_features(text: bytes, words: Sequence[bytes]) -> list[bytes]:
    """Shares of symbols, repeated words and capital words, in steps."""
    if not words:
        return [b"\0empty"]
    symbols = sum(map(text.count, b"#*$%&|<>")) / len(words)
    capitals = sum(map(bytes.isupper, words)) / len(words)
    variety = len(set(words)) / len(words) ** 0.8
    return [b"\0%s%d" % (name, min(9, int(10 * x))) for name, x in ((b"symbols", symbols), (b"capitals", capitals), (b"variety", variety))]


def text_features(text: str | None) -> np.ndarray:
    """Distinct hashed words without punctuation and case, and the text's shape."""
    data = (text or "").encode()
    words = data.split()
    found = {w.strip(PUNCTUATION) for w in set(data.lower().split())}
    return np.unique(np.fromiter((zlib.crc32(f) & BUCKETS for f in (*found, *shape_features(data, words))), np.int32))


def page_features(values: Sequence[object], size: int | None) -> np.ndarray:
    """Hashed metadata values by their place, and the size of the page in powers of two."""
    named = [f"{at}={v}" for at, v in enumerate(values)] + [f"size={int(size or 0).bit_length()}"]
    return np.unique(np.array([zlib.crc32(f.encode()) & BUCKETS for f in named], np.int32))


class Logistic:
    """Logistic model over the features that tell the classes apart."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray, least_z: float = 3.5, steps: int = 300, decay: float = 1e-3):
        features = np.concatenate(rows) if rows else np.array([], np.int32)
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        names, at = np.unique(features, return_inverse=True)
        good = np.bincount(at, labels[owner], len(names))
        bad = np.bincount(at, 1 - labels[owner], len(names))
        n_good, n_bad = max(labels.sum(), 1), max((1 - labels).sum(), 1)
        share = (good + bad) / (n_good + n_bad)
        z = (good / n_good - bad / n_bad) / np.sqrt(share * (1 - share) * (1 / n_good + 1 / n_bad) + 1e-12)
        chosen = np.abs(z) >= least_z
        self.names = names[chosen]
        keep, column = chosen[at], np.cumsum(chosen)[at] - 1
        owner, column = owner[keep], column[keep]
        # Both classes weigh the same, however rare one is.
        weight = np.where(labels > 0.5, 0.5 / n_good, 0.5 / n_bad)
        self.weights, self.bias = np.zeros(len(self.names)), 0.0
        moved, moved_bias = np.full(len(self.names), 1e-8), 1e-8
        for _ in range(steps):
            error = weight * (1 / (1 + np.exp(-np.clip(self.bias + np.bincount(owner, self.weights[column], len(rows)), -30, 30))) - labels)
            slope = np.bincount(column, error[owner], len(self.names)) + decay * self.weights / max(len(rows), 1)
            moved += slope**2
            moved_bias += error.sum() ** 2
            self.weights -= 0.3 * slope / np.sqrt(moved)
            self.bias -= 0.3 * error.sum() / math.sqrt(moved_bias)

    def margins(self, rows: pa.ListArray) -> np.ndarray:
        """Margin of each row, given as a list of distinct features."""
        owner = np.repeat(np.arange(len(rows)), np.diff(rows.offsets.to_numpy()))
        features = rows.flatten().to_numpy(zero_copy_only=False)
        if not len(self.names) or not len(features):
            return np.full(len(rows), self.bias)
        at = np.minimum(np.searchsorted(self.names, features), len(self.names) - 1)
        return self.bias + np.bincount(owner, np.where(self.names[at] == features, self.weights[at], 0.0), len(rows))


def as_lists(rows: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.array(rows, pa.list_(pa.int32()))


def fit_margins(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights and intercept (last) that turn margins into probabilities: Newton steps with a small ridge."""
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (labels - p) - 0.1 * w)
        w += change
        if np.abs(change).max() < 1e-8:
            break
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class CoTrained:
    """The two fitted views, their calibration and their combination.

    ``labelled`` holds the features of each row for both views. After each round
    but the last, ``surest`` gets this model and returns, for each view, the rows
    without label that it is surest about: their features for both views and the
    label, by a key of the row.
    """

    def __init__(self, labelled: list, labels: np.ndarray, surest: Callable[["CoTrained"], list[dict]], rounds: int):
        held = np.arange(len(labels)) % 4 == 3
        learned = np.flatnonzero(~held)
        kept_out = [as_lists([labelled[i][view] for i in np.flatnonzero(held)]) for view in (0, 1)]
        extra: list[dict] = [{}, {}]
        for turn in range(rounds + 1):
            self.views = []
            for view in (0, 1):
                rows = [labelled[i][view] for i in learned] + [features[view] for features, _ in extra[view].values()]
                known = [*labels[learned], *(label for _, label in extra[view].values())]
                self.views.append(Logistic(rows, np.array(known, float)))
            # Sure by its own error on rows it did not learn from, not by the margin's size alone.
            margins = np.column_stack([view.margins(rows) for view, rows in zip(self.views, kept_out)])
            self.calibrated = [fit_margins(margins[:, k : k + 1], labels[held]) for k in (0, 1)]
            if turn < rounds and len(labels):
                for other, found in zip((1, 0), surest(self)):
                    extra[other] |= found
        self.combined = fit_margins(margins @ np.diag([c[0] for c in self.calibrated]) + [c[1] for c in self.calibrated], labels[held])

    def scores(self, text: pa.ListArray, page: pa.ListArray) -> list[np.ndarray]:
        """Chances of being good by text, by page and by both."""
        a, b = (c[0] * v.margins(rows) + c[1] for c, v, rows in zip(self.calibrated, self.views, (text, page)))
        both = self.combined[0] * a + self.combined[1] * b + self.combined[2] if hasattr(self, "combined") else a + b
        return [sigmoid(a), sigmoid(b), sigmoid(both)]


@F.arrow_udf(ArrayType(IntegerType()))
def hashed_text(text: pa.Array) -> pa.Array:
    return pa.array([text_features(t.as_py()) for t in text], pa.list_(pa.int32()))


@F.arrow_udf(ArrayType(IntegerType()))
def hashed_page(page: pa.Array, size: pa.Array) -> pa.Array:
    return as_lists([page_features(values, n) for values, n in zip(page.to_pylist(), size.to_pylist())])


def _scored(model: CoTrained, spark: SparkSession):
    """Arrow UDF: the model's scores of hashed texts and pages."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(SCORES)
    def scores(text: pa.Array, page: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in shared.value.scores(text, page)], SCORES.names)

    return scores("text", "page")


def _unlabelled_scores(hashed: DataFrame, known: DataFrame, model: CoTrained) -> DataFrame:
    """(key, text_score, page_score) of the documents without a label.

    All documents are scored where they lie, so that only scores and no features are shuffled.
    An anti-join would be planned below the scoring.
    """
    scored = hashed.select("doc_id", "key", _scored(model, hashed.sparkSession).alias("s")).select("doc_id", "key", "s.text_score", "s.page_score")
    labelled = known.select("doc_id", F.lit(True).alias("labelled"))
    return scored.join(labelled, "doc_id", "left").filter(F.col("labelled").isNull()).drop("doc_id", "labelled")


def _surest(hashed: DataFrame, known: DataFrame, model: CoTrained, most: int, sure: float) -> list[dict]:
    """For each view up to ``most`` rows of each class that it is surest about, copies once."""
    chances = _unlabelled_scores(hashed, known, model).groupBy("key").agg(F.first("text_score").alias("0"), F.first("page_score").alias("1")).transform(materialize)
    best = None
    for view in ("0", "1"):
        for good, chance in ((1.0, F.col(view)), (0.0, 1 - F.col(view))):
            some = chances.select("key", F.lit(int(view)).alias("view"), F.lit(good).alias("good"), chance.alias("chance"))
            some = some.filter(F.col("chance") >= sure).orderBy(F.desc("chance"), "key").limit(most)
            best = some if best is None else best.unionByName(some)
    best = best.groupBy("key").agg(F.collect_list(F.struct("view", "good")).alias("labels"))
    found: list[dict] = [{}, {}]
    for row in hashed.join(F.broadcast(best), "key").dropDuplicates(["key"]).select("key", "text", "page", "labels").toArrow().to_pylist():
        for label in row["labels"]:
            found[label["view"]][row["key"]] = ([np.array(row[c], np.int32) for c in ("text", "page")], label["good"])
    # In order of the keys, so that a fit doesn't depend on the order of rows.
    return [dict(sorted(some.items())) for some in found]


def score_quality(
    docs: DataFrame, labels: DataFrame, metadata: Sequence[str], doc_id: str = "doc_id", text: str = "text",
    good: str = "good", sample: int = 8_000, rounds: int = 3, exchanged: int = 400, sure: float = 0.98,
) -> DataFrame:
    """(doc_id, text_score, page_score, quality_score, kept) of every document.

    ``labels`` has ``doc_id`` and ``good`` (0 or 1); rows with a null there are
    unlabelled, and an id labelled both ways is bad. Null texts are empty. Of
    repeated ids one row is learned from, and each gets its score. With no labels
    of either class all scores are near 0.5.
    """
    bound_batches(docs.sparkSession)
    whole = F.col(text).cast("string")
    page = F.array(*(F.col(c).cast("string") for c in metadata)).cast("array<string>")
    hashed = docs.select(F.col(doc_id).alias("doc_id"), hashed_text(whole).alias("text"), hashed_page(page, F.length(whole)).alias("page"))
    hashed = hashed.select("*", F.xxhash64("text", "page").alias("key")).transform(materialize)
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(good).cast("double").alias("good")).dropna().groupBy("doc_id").agg(F.min("good").alias("good"))
    order = F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample"))
    chosen = known.join(hashed.select("doc_id"), "doc_id", "left_semi").orderBy(order, "doc_id").limit(sample)
    rows = hashed.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min(F.struct("key", "text", "page", "good")).alias("row"))
    rows = sorted(rows.toArrow().to_pylist(), key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), str(r["doc_id"])))
    seen = [[np.array(r["row"][c], np.int32) for c in ("text", "page")] for r in rows]
    truth = np.array([r["row"]["good"] for r in rows], float)
    model = CoTrained(seen, truth, lambda model: _surest(hashed, known, model, exchanged, sure), rounds)
    scored = hashed.select("doc_id", _scored(model, docs.sparkSession).alias("s"))
    return scored.select("doc_id", "s.*", (F.col("s.quality_score") >= 0.5).alias("kept"))
