"""A search index of the stored feed: any search word is counted from the parts of it that can match.

The index has two tables. ``tokens`` counts each token per topic and day.
``groups`` leads from every group of one to three characters to the tokens that
contain it. A search word's first three characters lead to the tokens worth
comparing, and these to their counts. Both tables are split into parts by a hash
of what they are looked up by, and sorted within each part, so a search opens
one part of ``groups``, then only parts of ``tokens`` that hold a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import check_search_word
from feedlens.operators.search import character_groups, word_index

PARTS = 64


def part_of(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(PARTS)).cast("int")


def _write(rows: DataFrame, key: str, path: str) -> None:
    """Write ``rows`` by the part of ``key``; a part too large for one task is split."""
    parts = rows.withColumn("part", part_of(F.col(key))).hint("rebalance", "part")
    parts.sortWithinPartitions("part", key).write.partitionBy("part").parquet(path)


class SearchIndex:
    """The index under ``path``, a folder that ``build`` fills."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @classmethod
    def build(cls, bus: DataFrame, path: str) -> "SearchIndex":
        """Index the posts and messages of ``bus``. ``path`` must be new."""
        index = cls(bus.sparkSession, path)
        _write(word_index(bus), "token", f"{path}/tokens")
        vocabulary = index.tokens().select("token").distinct()
        _write(vocabulary.select(F.explode(character_groups(F.col("token"))).alias("characters"), "token"), "characters",
               f"{path}/groups")
        return index

    def tokens(self) -> DataFrame:
        """Occurrences and distinct messages per topic, UTC publish day and lower-case token."""
        schema = "topic STRING, day DATE, token STRING, occurrences BIGINT, messages BIGINT, part INT"
        return self.spark.read.schema(schema).parquet(f"{self.path}/tokens")

    def matches(self, word: str) -> DataFrame:
        """The distinct tokens that contain the search word in any letter case."""
        word = check_search_word(word)
        groups = self.spark.read.schema("characters STRING, token STRING, part INT").parquet(f"{self.path}/groups")
        first = F.lit(word[:3])
        return groups.where((F.col("part") == part_of(first)) & (F.col("characters") == first)
                            & F.col("token").contains(F.lit(word))).select("token")

    def count(self, word: str, *keys: str) -> DataFrame:
        """Occurrences of a search word per ``keys`` (such as topic and day); only keys with any."""
        found = self.matches(word)
        parts = [r[0] for r in found.select(part_of(F.col("token"))).distinct().collect()]  # at most PARTS numbers
        hits = self.tokens().where(F.col("part").isin(parts)).join(found, "token", "left_semi")
        return hits.groupBy(*keys).agg(F.sum("occurrences").cast("long").alias("occurrences"))
