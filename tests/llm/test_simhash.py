"""Fingerprints and groups against all pairs compared."""

import random
import re

import xxhash

from tablelearn.llm import simhash

from .texts import ODD, prose, vocabulary


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    """Smallest id reachable, by comparing all pairs until nothing changes."""
    least = dict.fromkeys(prints)
    for start in sorted(prints):
        if least[start] is None:
            reached = [start]
            while reached:
                at = reached.pop()
                if least[at] is None:
                    least[at] = start
                    reached += [o for o in prints if least[o] is None and (prints[o] ^ prints[at]).bit_count() <= max_bits]
    return least


def test_groups_match_all_pairs(spark):
    rng = random.Random(4)
    words = vocabulary(2, "abcdefghij")
    texts = [*ODD]
    for _ in range(40):
        text = prose(rng, words, rng.randint(40, 300))
        texts += [text, text.upper(), text + " tail", text.replace(" ", "  ", 3)]
    docs = spark.createDataFrame([(at, t, "x") for at, t in enumerate(texts)], "doc_id long, text string, print string").repartition(6)
    prints = {at: plain_fingerprint(t) for at, t in enumerate(texts)}
    least = components(prints, 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {at: (f"{p:016x}", least[at]) for at, p in prints.items()}


def test_links_keep_chains_and_crowded_lists_connected(spark):
    rng = random.Random(6)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        at = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            prints.add(at)
            for _ in range(rng.randint(1, 3)):
                at ^= 1 << rng.randrange(64)
    # Many that share all but the lowest bytes.
    prints |= {0xABCDEF << 40 | rng.getrandbits(16) for _ in range(500)}
    by_id = dict(enumerate(sorted(prints)))
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    rows = spark.createDataFrame([(signed(p),) for p in by_id.values()], "print long")
    number = {signed(p): at for at, p in by_id.items()}
    parent = {at: at for at in by_id}

    def find(u):
        while parent[u] != u:
            u = parent[u]
        return u

    for r in simhash.near_links(rows, 2).collect():
        assert ((r.src ^ r.dst) & (1 << 64) - 1).bit_count() <= 2
        a, b = sorted((find(number[r.src]), find(number[r.dst])))
        parent[b] = a
    assert {at: find(at) for at in by_id} == components(by_id, 2)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
