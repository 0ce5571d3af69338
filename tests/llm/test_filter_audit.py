import re
from itertools import permutations

from tablelearn.llm import filter_audit

from .texts import ODD


def brute_force(docs, labels):
    """Apply the filters one after the other in every order."""
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, tox in labels if tox == 1}
    fails = []
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copied = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs)
        tests = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": copied,
        }
        fails.append((source or "", doc_id, {name for name, failed in tests.items() if failed}))
    orders = list(permutations("ABCDE"))
    out = {}
    for part in {source for source, _, _ in fails}:
        rows = [(i, failed) for source, i, failed in fails if source == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in orders:
            left = rows
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in failed for _, failed in rows) - len(gone),
                    sum(failed == {name} for _, failed in rows),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
        for part_, order, step in list(out):
            if part_ == part:
                out[part_, order, step].append(shapley[order[step - 1]])
    return out


def audited(spark, docs, labels):
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 AS failed", "2 AS part")
    found = filter_audit.audit_text_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert found.columns[:3] == ["part", "filter_order", "step"]
    return {tuple(row[:3]): list(row[3:]) for row in found.collect()}


def test_audit_equals_running_every_order(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join(words[:20] * 5), " ".join(words) + " 5%", " ".join(words).upper(), "SHORT $", *ODD]
    docs = [(i, texts[i * 7 % len(texts)], [None, "", "web", "books"][i % 4]) for i in range(90)]
    docs += [(None, texts[0], "web"), (None, texts[0], "web"), (3, texts[0], "web"), (3, texts[0], "web")]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 120, 3)] + [(3, None, 1), (6, 1, None)]
    assert audited(spark, docs, labels) == brute_force(docs, labels)


def test_a_very_long_text_and_an_empty_table(spark):
    docs = [(1, "word " * 1_000_000, "web"), (2, "word " * 1_000_000, "web"), (3, "x" * 3_000_000, "web")]
    assert audited(spark, docs, []) == brute_force(docs, [])
    assert audited(spark, [], []) == {}
