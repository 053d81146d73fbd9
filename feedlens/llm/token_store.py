"""Token ids in compressed files with access to single documents.

One zstandard dictionary is trained on the serialized ids of sample documents
and shared by all files, so that even short documents compress well on their
own. An index holds each document's place, so a reader fetches and unpacks one
document without its neighbours. Layout of a store:

- ``dictionary``: the dictionary, named in the index by its SHA-256.
- ``data/<unique name>.ids``: compressed documents, one after the other.
- ``index``: Parquet with doc_id, shard, file, place, bytes, width (bytes per
  id), n_tokens, before (ids of earlier documents in the shard) and dictionary.

Shards follow ascending doc_id. A task writes each file under a name of its own
and the index takes in the files of finished tasks only, so a task that runs
again leaves nothing wrong behind.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tokens import encoder
from feedlens.plans.workspace import write_table
from feedlens.sources.files import open_storage

SAMPLE_DOCS = 1_000
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 64 << 10
INDEX = ("doc_id long, shard int, file string, place long, bytes long, width int, n_tokens long, before long, "
         "dictionary string")


def _serialize(ids: bytes) -> tuple[bytes, int]:
    """Little-endian 32-bit ids, in 16 bits each where all fit, and the bytes per id."""
    values = np.frombuffer(ids, "<u4")
    return (values.astype("<u2").tobytes(), 2) if not values.size or values.max() < 1 << 16 else (ids, 4)


def train_dictionary(docs: DataFrame, tokenizer: str, end: bytes) -> bytes:
    """A dictionary from at most ``SAMPLE_DOCS`` documents, chosen by hash, of at most ``SAMPLE_CHARS`` characters."""
    step = max(1, docs.count() // SAMPLE_DOCS)
    order = F.xxhash64("doc_id", F.lit("dictionary"))
    sample = (docs.where(F.pmod(order, F.lit(step)) == 0).where(F.length("text") <= SAMPLE_CHARS)
              .orderBy(order).limit(SAMPLE_DOCS))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer)
        for batch in batches:
            yield pd.DataFrame({"ids": [_serialize(encode(t) + end)[0] for t in batch["text"]]})

    samples = [bytes(r.ids) for r in sample.select("text").mapInPandas(run, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to train on: they serve as the dictionary themselves
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, level: int = 3) -> None:
    """Encode every row of ``docs`` (``doc_id``, ``text``) into a new store at ``path``, ordered by doc_id.

    Each document ends with ``end_id``; a null or empty text is that id alone. A
    null doc_id sorts first; rows that share a doc_id are stored each on their
    own, in an order fixed by their text. Other columns are ignored.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    dictionary = train_dictionary(docs, tokenizer, end)
    name = hashlib.sha256(dictionary).hexdigest()
    storage, folder = open_storage(path)
    storage.create_dir(f"{folder}/data", recursive=True)
    with storage.open_output_stream(f"{folder}/dictionary") as out:
        out.write(dictionary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, shard, out, place, before = encoder(tokenizer), TaskContext.get().partitionId(), None, 0, 0
        compressor = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary))
        storage, folder = open_storage(path)
        file = f"data/{uuid.uuid4().hex}.ids"
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids, width = _serialize(encode(text) + end)
                packed = compressor.compress(ids)
                out = out or storage.open_output_stream(f"{folder}/{file}")
                out.write(packed)
                rows.append((doc_id, shard, file, place, len(packed), width, len(ids) // width, before, name))
                place, before = place + len(packed), before + len(ids) // width
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")]).astype({"doc_id": "Int64"})
        if out:
            out.close()

    order = ["doc_id", F.xxhash64("text")]
    index = docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(run, INDEX)
    write_table(index, f"{path}/index")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit. Filter the result by doc_id to
    fetch single documents; only those are read and unpacked.
    """
    index = spark.read.parquet(f"{path}/index")
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))  # a row per file
    files = max(1, shards.count())
    placed = (index.join(F.broadcast(starts), "shard").withColumn("start", F.col("base") + F.col("before"))
              .repartition(files, "shard").sortWithinPartitions("file", "place"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, folder = open_storage(path)
        with storage.open_input_stream(f"{folder}/dictionary") as source:
            dictionary = source.read()
        name = hashlib.sha256(dictionary).hexdigest()
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        source, opened = None, None
        for batch in batches:
            for part in (batch.iloc[i:i + 1000] for i in range(0, len(batch), 1000)):
                texts = []
                for row in part.itertuples(index=False):
                    if row.dictionary != name:
                        raise ValueError(f"{row.file} was written with another dictionary")
                    if row.file != opened:
                        source, opened = storage.open_input_file(f"{folder}/{row.file}"), row.file
                    ids = unpacker.decompress(source.read_at(row.bytes, row.place))
                    texts.append(ids if row.width == 4 else np.frombuffer(ids, "<u2").astype("<u4").tobytes())
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "start": part["start"],
                                    "n_tokens": part["n_tokens"], "ids": texts})

    return placed.mapInPandas(run, "doc_id long, start long, n_tokens long, ids binary")
