"""Word counts against a plain recount; verdicts on prose, repetition and noise."""

import random
import re

from tablelearn.llm import quality_rules

from .texts import ODD, prose, vocabulary


def recount(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:at] for at, line in enumerate(lines)), len(repeated),
    )


def test_counts_and_verdicts(spark):
    rng = random.Random(5)
    words = vocabulary(1, "etaoinshrdlu", 3000)
    good = [prose(rng, words, n) for n in (80, 400, 3000)]
    repeats = " ".join(["one line sold again"] * 300)
    noise = "".join(chr(rng.randint(0x4E00, 0x9FFF)) + " " * (rng.random() < 0.2) for _ in range(6000))
    texts = [*ODD, *good, repeats, noise, "a b a b a b c\na b c\na b c", "| a |\n\n| a |\n# b"]
    rows = [(at, text, "x", -1) for at, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words long")
    found = {r.doc_id: r for r in quality_rules.with_quality(docs).collect()}
    assert len(found) == len(texts)
    for at, text in enumerate(texts):
        r = found[at]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == recount(text), text
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    kept = {at for at, r in found.items() if r.kept}
    assert kept == set(range(len(ODD), len(ODD) + len(good)))


def test_symbols_and_lists_go_and_prose_stays(spark):
    # Made-up junk: symbols attached to words, and short entries between bars.
    rng = random.Random(8)
    words = vocabulary(1, "etaoinshrdlu", 3000)
    good = [prose(rng, words, rng.randint(80, 2000)) for _ in range(600)]
    plain = [prose(rng, words, rng.randint(400, 2000)).split() for _ in range(20)]
    symbols = [" ".join(w + rng.choice(("***", "$$$")) for w in text) for text in plain]
    lists = [" | ".join(rng.sample(sorted(set(words)), rng.randint(400, 2000))) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(good + symbols + lists)), "doc_id long, text string")
    found = {r.doc_id: r for r in quality_rules.with_quality(docs).collect()}
    assert not any(r.base_failed for r in found.values())
    assert sum(found[at].kept for at in range(len(good))) >= 0.97 * len(good)
    assert not any(found[at].kept for at in range(len(good), len(found)))


def test_many_copies_do_not_set_what_is_usual(spark):
    rng = random.Random(9)
    words = vocabulary(1, "etaoinshrdlu", 3000)
    good = [prose(rng, words, rng.randint(80, 2000)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(good + good[:1] * 900)), "doc_id long, text string")
    assert quality_rules.with_quality(docs).filter("doc_id < 300 and kept").count() >= 0.97 * len(good)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality_rules.with_quality(docs).count() == 0
