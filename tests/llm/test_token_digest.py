"""Digests against the tokenizer library."""

import hashlib
import os

import tiktoken

from tablelearn.llm import bpe, token_digest

from .texts import ODD


def test_digests_are_those_of_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("library", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks_from_tiktoken(path), special_tokens={})
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in token_digest.round_trip_digests(docs, path).collect()}
    for at, text in enumerate(ODD):
        ids = library.encode_ordinary(text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), text or "")]
        assert found[at] == (len(ids), *digests)
