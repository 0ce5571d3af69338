"""Repeated passages against a plain in-memory version."""

import random

from tablelearn.llm.line_dedup import remove_repeated_lines

from .texts import ODD


def plainly(docs):
    """Texts left when every repeated three-line window but the first is cut."""
    seen, left = set(), {}
    for doc_id, text in sorted(docs.items()):
        lines = (text or "").split("\n")
        full = [at for at, line in enumerate(lines) if line.strip(" \t\n\x0b\x0c\r")]
        gone = set()
        for a, b, c in zip(full, full[1:], full[2:]):
            window = tuple(lines[i].strip(" \t\n\x0b\x0c\r") for i in (a, b, c))
            if window in seen:
                gone.update(range(a, c + 1))
            seen.add(window)
        left[doc_id] = (None if text is None else "\n".join(l for i, l in enumerate(lines) if i not in gone), len(gone))
    return left


def test_matches_the_plain_version(spark):
    rng = random.Random(2)
    passages = [[f"line {p} {i}" for i in range(rng.randint(2, 6))] for p in range(12)]
    texts = dict(enumerate(ODD))
    for at in range(len(ODD), 150):
        lines = [line for _ in range(rng.randint(1, 5)) for line in [*rng.choice(passages), *[f"own {rng.random()}"] * rng.randint(0, 2)]]
        for _ in range(rng.randint(0, 2)):
            lines.insert(rng.randrange(len(lines) + 1), "  ")
        texts[at] = "\n".join(lines)
    rows = [(k, t, "x", k) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_lines string, first long").repartition(5)
    got = remove_repeated_lines(docs)
    assert sorted(got.columns) == sorted(docs.columns)
    assert {r.doc_id: (r.text, r.removed_lines) for r in got.collect()} == plainly(texts)


def test_equal_rows_keep_their_text_and_null_ids_are_allowed(spark):
    text = "a b\nc d\ne f\ng h"
    docs = spark.createDataFrame([(1, text), (1, text), (None, "other\nlines\nhere"), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text) for r in remove_repeated_lines(docs).collect())
    assert got == [(0, "other\nlines\nhere"), (1, text), (1, text), (2, "")]


def test_long_passages_within_lines_go_and_short_ones_stay(spark):
    passage = " ".join(" ".join(f"word{s}x{i}" for i in range(15)) + "." for s in range(4))
    phrase = "Well then. So it is. Good day."
    texts = [f"Begin here. {passage} End one.", f"Start there. {passage} End two.\n{phrase} Some more.", f"Other. {phrase} Last.", passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(docs).collect()}
    assert left == {0: (texts[0], 0), 1: (f"Start there. End two.\n{phrase} Some more.", 0), 2: (texts[2], 0), 3: ("", 1)}


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
