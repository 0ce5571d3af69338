"""The document pipeline on a small table with planted copies, noise and shared passages."""

import random

import corpus_pipeline

from .texts import ODD, prose, vocabulary


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(12)
    words = vocabulary(5, "etaoinshrdlucm", 3000)
    shared = prose(rng, words, 60)
    texts = [prose(rng, words, rng.randint(100, 600)) for _ in range(80)]
    clean = len(texts)
    texts += [texts[3], texts[4] + " x", texts[5] + "\n" + shared, texts[6] + "\n" + shared, "buy now " * 400, *ODD]
    rows = [(at, t, "aa", "s", len(t or "")) for at, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.schema.simpleString() == docs.schema.simpleString()
        docs = corpus_pipeline.materialize(after)
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(clean)) <= set(left["quality rules"]) and clean + 4 not in left["quality rules"]
    assert set(left["language id"]) == set(left["quality rules"])
    assert sum(shared in t for t in left["line dedup"].values()) == 1
    assert set(range(clean)) <= set(left["near duplicates"]) and clean not in left["near duplicates"]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left["near duplicates"])


def test_null_and_repeated_ids_keep_their_own_texts(spark):
    rng = random.Random(13)
    texts = [prose(rng, vocabulary(5, "etaoinshrdlucm", 3000), 200) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[3]), (9, texts[4]), (None, texts[4]), (1, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    expected = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4]), (1, texts[5])]
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted((i or 0, t) for i, t in expected)


def test_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
