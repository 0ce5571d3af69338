import random
import re
from collections import Counter

import pytest

from tablelearn.llm import spelling_variants

from .texts import ODD, vocabulary


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts: dict[str, int]) -> set[tuple]:
    partners = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and near(w, v)] for w in counts}
    forms = {}
    for word, others in partners.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best is not None and counts[best] >= 10 * counts[word] else None
    out = set()
    for word, n in counts.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        out.add((word, forms[word], root, n, len(partners[word]), counts.get(forms[word])))
    return out


def edited(rng: random.Random, word: str) -> str:
    at = rng.randrange(len(word))
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("aeßü") + word[at + 1 :], word[:at] + rng.choice("aeßü") + word[at:]])


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(5)
    found = Counter()
    for word in vocabulary(3, "abcdeß", 60) + ["aaaaaaaa", "x" * 5000]:
        n = rng.choice([5, 400, 30_000])
        found[word] = n
        for _ in range(6):
            variant = edited(rng, word)
            found.setdefault(variant, max(1, n // rng.choice([5, 10, 11, 100])))
            if len(variant) > 1:
                found.setdefault(edited(rng, variant), max(1, n // 200))
    return {word: n for word, n in found.items() if word}


def test_variants_equal_comparing_all_words(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = {tuple(row) for row in spelling_variants.spelling_variants(words).collect()}
    assert got == brute_force(counts)
    assert max(len({w for w in counts if near(w, v)}) for v in counts) > 5


def test_a_full_filter_loses_nothing(spark, counts, monkeypatch):
    monkeypatch.setattr(spelling_variants, "LEAST_BLOCKS", 1)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    some = words.filter("length(word) < 100")
    filters = spelling_variants.bloom_filters(some, max_bytes=1)
    assert {len(blocks) for blocks in filters.values()} == {1}
    got = {tuple(row) for row in spelling_variants.spelling_variants(some).collect()}
    assert got == brute_force({word: n for word, n in counts.items() if len(word) < 100})


def test_vocabulary_counts_runs_of_letters(spark):
    texts = ["Straßenbahn ÉTOILES letters LETTERS short underscore_joined nineteenth19th", "again Letters", "again Letters", *ODD]
    expected = Counter(
        re.sub("[A-Z]+", lambda m: m.group().lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(run) >= 7
    )
    docs = spark.createDataFrame([(None, text) for text in texts], "doc_id long, text string").selectExpr("*", "'x' AS word", "1 AS n")
    found = spelling_variants.vocabulary(spelling_variants.letter_runs(docs, 7), 7, 2)
    assert {row["word"]: row["n"] for row in found.collect()} == {word: n for word, n in expected.items() if n > 1}


def test_no_words(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
