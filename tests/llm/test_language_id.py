"""Held-out accuracy on invented languages, and spans of mixed text."""

import random

from tablelearn.llm import language_id

from .texts import ODD, prose, vocabulary

LETTERS = {"aa": "etaoinshr", "bb": "aeioukzjw", "cc": "абвгдежзик"}


def test_accuracy_and_spans(spark):
    rng = random.Random(7)
    words = {lang: vocabulary(at, letters, 600) for at, (lang, letters) in enumerate(LETTERS.items())}
    rows = [(lang, prose(rng, words[lang], 60)) for lang in LETTERS for _ in range(60)]
    counts = language_id.learn(spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string"))
    assert sorted(counts) == sorted(LETTERS)
    new = [(lang, prose(rng, words[lang], 25), 1.5) for lang in LETTERS for _ in range(50)]
    got = language_id.with_language(spark.createDataFrame(new, "lang string, text string, score double"), counts)
    assert got.filter("lang = lang_pred and score > 0.9").count() >= 0.97 * len(new)

    mixed = " ".join(w for lang in ("aa", "cc", "bb") for w in rng.choices(words[lang], k=30))
    odd = spark.createDataFrame([(at, t) for at, t in enumerate([mixed, *ODD, "123 456"])], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.with_language(odd, counts).collect()}
    assert len(found) == len(ODD) + 2
    spans = [(s.lang, s.first_word) for s in found[0].spans]
    assert [lang for lang, _ in spans] == ["aa", "cc", "bb"]
    assert spans[1][1] == 30 and abs(spans[2][1] - 60) <= 2
    for at, text in enumerate([*ODD, "123 456"], 1):
        assert (found[at].lang_pred == "und") == (not any(map(str.isalpha, text or ""))), text
        assert 0 <= found[at].score <= 1


def test_best_path_beats_every_other(spark):
    """Against all paths over a few words."""
    from itertools import product

    import numpy as np

    rng = np.random.default_rng(1)
    model = language_id.Model({"aa": {" ab": 1, "ab ": 1, "script latin": 2}, "bb": {" cd": 1, "cd ": 1, "script latin": 2}}, 2.0)
    for _ in range(200):
        scores = rng.normal(scale=2, size=(6, 2))
        total = lambda path: scores[range(6), path].sum() - 2.0 * np.count_nonzero(np.diff(path))
        assert np.isclose(total(model.path(scores)), max(total(list(p)) for p in product((0, 1), repeat=6)))


def test_nothing_learned(spark):
    docs = spark.createDataFrame([("a", "some text")], "lang string, text string")
    counts = language_id.learn(docs.limit(0))
    assert [r.lang_pred for r in language_id.with_language(docs, counts).collect()] == ["und"]
    assert language_id.with_language(docs.limit(0), language_id.learn(docs)).count() == 0
