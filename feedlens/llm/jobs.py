"""The corpus operators as jobs over a table folder.

Each job reads whole tables from ``<tables_dir>/<name>.parquet`` and returns a
DataFrame. Work tables, archives and token files go to a fresh folder under the
shared folder named by ``spark.checkpoint.dir``. Jobs that tokenize use the
files ``word_bpe_49k.json`` and ``byte_bpe_multi_50k.tiktoken`` in the folder
named by the environment variable ``TOKENIZER_DIR``, which every machine must have.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (byte_bpe, fill_middle, hilbert, line_dedup, mixing, packing, page_quality, quality, simhash,
                          token_store, url_reputation, vector_search, warc, whitening)
from feedlens.plans.workspace import run_dir
from feedlens.sources.tables import read_table

URL_RULES = [
    url_reputation.Rule("allow", "org", "/"),
    url_reputation.Rule("block", "example.org", "/es/"),
    url_reputation.Rule("block", "example.org", "/en/1"),
    url_reputation.Rule("allow", "com", "/fr/"),
    url_reputation.Rule("block", "com", "/de/"),
]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    return vector_search.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token store and report what it holds: place, length and checksum of each."""
    path = run_dir(spark, "tokenized_documents")
    token_store.write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer_path())
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What dropping repeated lines does to each document, with the SHA-256 of the text that stays."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"), run_dir(spark, "deduplicated_lines"))
    return kept.select("doc.doc_id", "n_lines", F.col("n_dropped").cast("long"), F.sha2("kept_text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a web archive and list its records."""
    path = run_dir(spark, "archived_pages")
    warc.write_archive(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archive(spark, path).drop("payload")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to shards along a Hilbert curve over source, language and size, and list what these hold."""
    written = hilbert.write_shards(read_table(spark, tables_dir, "documents"), run_dir(spark, "sharded_documents"))
    return written.select("doc.doc_id", hilbert.text_size(F.col("doc.text")).alias("size"),
                          hilbert.text_checksum(F.col("doc.text")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"), "cell")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    judged = quality.judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                                   run_dir(spark, "judged_documents"), carry=["doc_id"])
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the source mix takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"), run_dir(spark, "mixed_documents"), carry=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), run_dir(spark, "near_duplicate_documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequences made from all documents, with a checksum of their ids."""
    return packed_pieces(read_table(spark, tables_dir, "documents"), run_dir(spark, "packed_documents"))


def packed_pieces(docs: DataFrame, path: str) -> DataFrame:
    return packing.write_buckets(packing.pack_documents(docs, tokenizer_path()), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on each page by fixed rules or the reputation of its host.

    A host's record is how many of its pages read like documents labelled as poor.
    """
    pages, docs, labels = (read_table(spark, tables_dir, name) for name in ("pages", "documents", "labels"))
    return url_reputation.judge_urls(pages, page_quality.poor_pages(pages, docs, labels), URL_RULES,
                                     run_dir(spark, "judged_urls"))


def byte_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with byte-level BPE, decode them again, and report checksums of both."""
    encoded = byte_bpe.encode_documents(read_table(spark, tables_dir, "documents"), ranks_path())
    decimals = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(decimals, 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decoded(F.col("ids"), ranks_path()), 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitened embeddings, one row per vector and component, with the quality of the fit."""
    vectors = read_table(spark, tables_dir, "embeddings")
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], schema)
    share = F.array(*map(F.lit, model.explained)).cast("array<double>")
    rows = model.whiten(vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(share, F.col("place")).alias("explained"),
                       F.lit(model.identity_error(vectors)).alias("identity_error"))


def middle_filled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange all documents for fill-in-the-middle training, restore them, and report checksums of both."""
    moved = fill_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    return moved.select("doc.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
