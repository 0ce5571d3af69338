"""Digests of an encoding and of what it decodes to, to compare tokenizers without storing ids."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import bound_batches
from .bpe import ranks_from_tiktoken, worker_decoder, worker_encoder


def _digests(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    encoder, decoder = worker_encoder(vocabulary), worker_decoder(vocabulary)
    for batch in batches:
        counts, encoded, decoded = [], [], []
        for text in batch.column(1):
            ids = memoryview(encoder.encode(text.as_py())).cast("I").tolist()
            counts.append(len(ids))
            encoded.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
            decoded.append(hashlib.sha256((decoder.feed(ids) + decoder.finish()).encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def round_trip_digests(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode the ids again; one row per row of ``docs``.

    ``ids_sha256`` is taken over the decimal ids with a space between them,
    ``decoded_sha256`` over the UTF-8 bytes of the decoded text. A null text is empty.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    vocabulary = spark.sparkContext.broadcast(ranks_from_tiktoken(ranks_path))
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string")).mapInArrow(
        lambda batches: _digests(batches, vocabulary),
        f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
