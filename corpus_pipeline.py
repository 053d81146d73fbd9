"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and is written to Parquet
before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import jobs, line_dedup, mixing, quality, simhash
from feedlens.plans.workspace import run_dir, write_table
from feedlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    judged = quality.judge_quality(docs, read_table(spark, tables_dir, "labels"), run_dir(spark, "keep_good_documents"))
    return judged.where("kept").select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that many documents share; texts and their lengths change."""
    kept = line_dedup.drop_repeated_lines(docs, run_dir(spark, "drop_shared_lines"))
    changed = {"text": F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("doc.text")),
               "n_chars": F.when(F.col("n_dropped") > 0, F.length("kept_text")).otherwise(F.col("doc.n_chars"))}
    return kept.select(*(changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col("doc")[c].alias(c)
                         for c in docs.columns))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return simhash.keep_one_per_group(docs, run_dir(spark, "keep_one_near_duplicate"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its share of words."""
    mixed = mixing.mix_sources(docs, run_dir(spark, "mix"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return mixed.where("copies > 0").select("doc", copies.alias("copy")).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences."""
    return jobs.packed_pieces(docs, run_dir(spark, "pack"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``; returns the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    path = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, tables_dir), f"{path}/{number}")
    return docs
