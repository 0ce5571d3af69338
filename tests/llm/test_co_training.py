"""Held-out accuracy of document quality with few labels."""

import random

import numpy as np

from tablelearn.llm.co_training import CoTrained, _unlabelled_scores, score_quality

from .texts import ODD, prose, vocabulary


def test_accuracy_on_unlabelled_documents(spark):
    rng = random.Random(11)
    shared, good_words, bad_words = vocabulary(1, "etaoin"), vocabulary(2, "shrdlu", 80), vocabulary(3, "cmfwyp", 80)
    rows, labels, truth = [], [], {}
    for at in range(1500):
        good = rng.random() < 0.6
        text = prose(rng, shared, 60) + " " + " ".join(rng.choices(good_words if good else bad_words, k=6))
        site = rng.choice("abc" if good == (rng.random() < 0.9) else "xyz")
        rows.append((at, text, site, None))
        truth[at] = good
        if at % 5 == 0:
            labels.append((at, int(good)))
    rows += [(2000 + at, text, None, "x") for at, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string, good string").repartition(4)
    known = spark.createDataFrame([*labels, (None, 1), (7, None), labels[0]], "doc_id long, good int")
    got = {r.doc_id: r for r in score_quality(docs, known, metadata=["site"]).collect()}
    assert len(got) == len(rows)
    assert all(0 <= s <= 1 for r in got.values() for s in (r.text_score, r.page_score, r.quality_score))
    held = [at for at in truth if at % 5]
    assert sum(got[at].kept == truth[at] for at in held) > 0.93 * len(held)
    assert sum((got[at].page_score >= 0.5) == truth[at] for at in held) > 0.8 * len(held)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (2, None, None)], "doc_id long, text string, site string")
    none = spark.createDataFrame([], "doc_id long, good int")
    assert all(abs(r.quality_score - 0.5) < 0.1 for r in score_quality(docs, none, ["site"]).collect())
    assert score_quality(docs.limit(0), none, ["site"]).count() == 0


def test_only_scores_of_unlabelled_documents_are_joined(spark):
    model = CoTrained([], np.zeros(0), lambda model: [{}, {}], rounds=0)
    hashed = spark.createDataFrame([(i, [i], [1], i) for i in range(9)], "doc_id long, text array<int>, page array<int>, key long")
    known = spark.createDataFrame([(i, 1.0) for i in range(4)], "doc_id long, good double")
    scores = _unlabelled_scores(hashed, known, model)
    assert sorted(r.key for r in scores.collect()) == [4, 5, 6, 7, 8]
    plan = scores._jdf.queryExecution().optimizedPlan().toString()
    assert -1 < plan.index("Join") < plan.index("ArrowEvalPython")
