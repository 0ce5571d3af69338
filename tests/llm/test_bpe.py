"""Token ids against the tokenizer libraries, and exact round trips."""

import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablelearn.llm import bpe

from .texts import ODD

LIBRARY_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def ranks():
    return bpe.ranks_from_tiktoken(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    alphabet = "aaeinst ,.'’\n\t  01é混👩 \x1c"
    return ODD + ["".join(rng.choices(alphabet, k=rng.randint(1, 300))) for _ in range(400)]


def numbers(ids: bytes) -> list[int]:
    return list(memoryview(ids).cast("I"))


def test_transducer_gives_the_ids_of_the_library(ranks, texts):
    expected = tiktoken.Encoding("library", pat_str=LIBRARY_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.Encoder(bpe.transducing(ranks))
    for text in texts:
        assert numbers(encoder.encode(text)) == expected.encode_ordinary(text or ""), text


def test_few_states_and_words_change_nothing(ranks, texts):
    bounded = bpe.Encoder(lambda text: [i for p in split(text) for i in small.encode(p.encode())], max_words=3)
    split, small = bpe.regex.compile(bpe.SPLIT_PATTERN).findall, bpe.Transducer(ranks, max_states=20)
    usual = bpe.Encoder(bpe.transducing(ranks))
    for text in texts[:150]:
        assert bounded.encode(text) == usual.encode(text)


def test_json_vocabulary_agrees_with_its_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    encoder = bpe.Encoder(bpe.transducing(bpe.ranks_from_tokenizer_json(path)))
    for text in texts:
        assert numbers(encoder.encode(text)) == library.encode(text or "", add_special_tokens=False).ids, text


def test_streamed_decoding_matches_whole_decoding(ranks):
    byte = {token[0]: i for token, i in ranks.items() if len(token) == 1}
    # Made up: broken UTF-8 among good characters, long forms and surrogates included.
    for data in ["é混👩x".encode(), b"\xff\xe6\xb7a\xf0\x9f", b"\xc0\x80\xed\xa0\x80ok", b"\xf4\x90\x80\x80\xe0\x80"]:
        decoder = bpe.Decoder(ranks)
        parts = [decoder.feed([byte[b]]) for b in data] + [decoder.finish()]
        assert "".join(parts) == data.decode(errors="replace")


def test_round_trip_in_spark(spark, ranks, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    back = docs.select("doc_id", bpe.encoder_udf(spark, path)("text").alias("ids")).select(
        "doc_id", F.sha2(bpe.decoder_udf(spark, path)("ids").cast("binary"), 256).alias("digest")
    )
    assert {r.doc_id: r.digest for r in back.collect()} == {
        at: hashlib.sha256((text or "").encode()).hexdigest() for at, text in enumerate(texts)
    }
