"""Packing documents into training sequences of power-of-two lengths.

Each document's ids are cut into pieces whose lengths are powers of two, the
largest first, as in the binary form of its length. Every piece is a sequence
of its own, and sequences of equal length form a bucket, so a batch drawn from
one bucket needs no padding and no sequence crosses documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tokens import encoder

BUCKET_BITS = 56  # sequence numbers carry their bucket above these bits
BATCH_BYTES = 16 << 20


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two up to ``longest`` (itself one), in falling order."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, longest: int = 4096) -> DataFrame:
    """The sequences made from every row of ``docs`` (``doc_id``, ``text``), one row each.

    Returns doc_id, start (the document's ids before this piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens and sequence_id. Sequence
    numbers are unique and ascend by length. ``tokenizer`` is the path of a
    tokenizers file; ``end_id`` closes each document.

    A null or empty text is just its end id. Repeated rows are packed each on
    their own. Other columns are ignored.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer)
        columns = ["doc_id", "start", "length", "ids", "doc_tokens"]
        for batch in batches:
            pieces, held = [], 0
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids, start = encode(text) + end, 0
                for length in piece_lengths(len(ids) // 4, longest):
                    pieces.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4))
                    start += length
                held += len(ids)
                if held > BATCH_BYTES:
                    yield pd.DataFrame(pieces, columns=columns).astype({"doc_id": "Int64"})
                    pieces, held = [], 0
            if pieces:
                yield pd.DataFrame(pieces, columns=columns).astype({"doc_id": "Int64"})

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long")
    bucket = F.log2("length").cast("long") * (1 << BUCKET_BITS)
    return pieces.withColumn("sequence_id", bucket + F.monotonically_increasing_id())


def write_buckets(pieces: DataFrame, path: str) -> DataFrame:
    """Write sequences to ``path``, one folder ``length=<n>`` per bucket, and return them read back.

    A batch drawn from one folder needs no padding.
    """
    pieces.write.partitionBy("length").parquet(path)
    return pieces.sparkSession.read.schema(pieces.schema).parquet(path)
