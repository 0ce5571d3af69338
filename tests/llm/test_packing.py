"""Every token in exactly one place, and little padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tablelearn.llm import packing

from .texts import ODD, prose, vocabulary


def test_pieces_hold_every_id_once(spark):
    rng = random.Random(8)
    words = vocabulary(3, "etaoinshrdlu")
    texts = ODD + [prose(rng, words, rng.choice([3, 20, 100, 400, 900])) for _ in range(300)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    ids = {at: [*library.encode(t or "", add_special_tokens=False).ids, 0] for at, t in enumerate(texts)}
    docs = spark.createDataFrame([(at, t, "x") for at, t in enumerate(texts)], "doc_id long, text string, length string").repartition(7)
    rows = packing.pack_documents(docs, path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()
        assert zlib.crc32(part) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id]) and r.length > 0
    for found, total in [(pieces[at], len(ids[at])) for at in ids] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(found):
            assert start == end
            end += length
        assert end == total if total is not None else end <= 1024
    tokens = sum(map(len, ids.values()))
    assert len(sequences) == -(-tokens // 1024)


def test_patterns_fill_sequences_within_the_counts():
    rng = np.random.default_rng(1)
    counts = np.zeros(65, np.int64)
    np.add.at(counts, rng.integers(1, 64, 5000), 1)
    patterns = packing.packing_patterns(counts, 64)
    assert all(p @ np.arange(65) == 64 for p, _ in patterns)
    used = sum(p * times for p, times in patterns)
    assert (used <= counts).all()
    assert used @ np.arange(65) > 0.9 * (counts @ np.arange(65))
    assert packing.packing_patterns(np.zeros(65, np.int64), 64) == []


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
