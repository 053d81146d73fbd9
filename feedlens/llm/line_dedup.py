"""Removing lines that many documents share.

Line hashes are kept in levelled sorted runs. Documents arrive in batches, the
newest first; each batch merge-anti-joins the runs, so only lines not seen in
newer documents are new, and adds those as a run of its own. Once a level holds
enough runs they are merged into one run of the next level, which keeps the
number of runs to search small. Every run entry names the document that keeps
the line; all others lose it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.textcols import ascii_lower, bind, lines, trimmed
from feedlens.plans.workspace import table_exists, write_table

RUN_SCHEMA = "line BINARY, keeper BIGINT"
LIST_SCHEMA = "additions BIGINT, levels ARRAY<ARRAY<STRING>>"
NO_ID = -(1 << 63)  # stands for a null doc_id, older than all others


class LineRuns:
    """Sorted runs of (line hash, keeper) in the folder ``path``, each hash in one run only.

    A list of the runs that count is written after every addition. Opening the
    folder again goes on from the newest list, so what a crash cut short leaves
    no trace. Runs merged into others stay in the folder.
    """

    def __init__(self, spark: SparkSession, path: str, runs_per_level: int = 4):
        self.spark, self.path, self.runs_per_level = spark, path, runs_per_level
        self.additions, self.levels = 0, [[]]
        if table_exists(spark, f"{path}/lists"):
            newest = spark.read.schema(LIST_SCHEMA).parquet(f"{path}/lists").agg(F.max(F.struct("additions", "levels"))).first()[0]
            self.additions, self.levels = newest.additions, [list(level) for level in newest.levels]

    def _write(self, run: DataFrame) -> str:
        name = uuid.uuid4().hex
        write_table(run.sortWithinPartitions("line"), f"{self.path}/runs/{name}")
        return name

    def _read(self, names: list[str]) -> DataFrame:
        return self.spark.read.schema(RUN_SCHEMA).parquet(*(f"{self.path}/runs/{name}" for name in names))

    def all(self) -> DataFrame | None:
        names = [name for level in self.levels for name in level]
        return self._read(names) if names else None

    def add(self, batch: DataFrame) -> None:
        """Add the lines of ``batch`` (``line``, ``doc``) that no run holds, each with its newest document."""
        known, own = self.all(), batch.groupBy("line").agg(F.max("doc").alias("keeper"))
        self.levels[0].append(self._write(own if known is None else own.join(known.hint("merge"), "line", "left_anti")))
        for depth, level in enumerate(self.levels):
            if len(level) < self.runs_per_level:
                break
            merged = self._write(self._read(level).repartition("line"))
            self.levels[depth] = []
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(merged)
        self.additions += 1
        newest = self.spark.createDataFrame([(self.additions, self.levels)], LIST_SCHEMA)
        newest.coalesce(1).write.mode("append").parquet(f"{self.path}/lists")


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without surrounding blanks, A-Z lower-cased."""
    return ascii_lower(trimmed(line))


def line_hash(key: Column) -> Column:
    """128 bits, so that two different lines of even the largest corpus hardly ever meet."""
    return F.unhex(F.md5(key))


def found_in(value: Column, ascending: Column) -> Column:
    """Whether the sorted array holds ``value``, by binary search."""
    halves = F.transform(F.sequence(F.length(F.bin(F.size(ascending))) - 1, F.lit(0), F.lit(-1)), lambda b: F.pow(F.lit(2), b).cast("int"))

    def reached(v: Column) -> Column:
        return F.aggregate(halves, F.lit(0), lambda at, step: F.when(F.get(ascending, at + step - 1) <= v, at + step).otherwise(at))

    return bind(value, lambda v: F.coalesce(F.get(ascending, reached(v) - 1) == v, F.lit(False)))


def drop_repeated_lines(docs: DataFrame, path: str, min_chars: int = 40, min_docs: int = 5,
                        batches: int = 4, runs: str | None = None) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share, but for the newest copy.

    Returns the columns of ``docs`` as the struct ``doc``, and kept_text,
    n_lines and n_dropped. Lines whose key has fewer than ``min_chars``
    characters always stay. Work tables go to ``path``.

    ``runs`` names a folder that keeps the repeated lines from call to call. New
    documents then also lose the lines that earlier calls found, whose copy
    stays where it was, and the earlier documents are not read again. Lines
    count as repeated once ``min_docs`` documents of one call share them.

    ``doc_id`` orders documents; a null one is older than all others. Rows that
    share a doc_id count as one document and keep or lose lines alike. A null or
    empty text is one empty line. A document may lose all its lines; it then
    keeps an empty text.
    """
    texts = docs.select(F.struct(*docs.columns).alias("doc"))
    text = F.coalesce("doc.text", F.lit(""))
    number = F.coalesce("doc.doc_id", F.lit(NO_ID)).alias("number")

    keys = F.filter(F.transform(lines(text), line_key), lambda k: F.length(k) >= min_chars)
    held = write_table(texts.select(number.alias("doc"), F.explode(F.array_distinct(
        F.transform(keys, line_hash))).alias("line")), f"{path}/lines")
    counts = held.groupBy("line").agg(F.count_distinct("doc").alias("docs")).where(F.col("docs") >= min_docs)
    # Written, so that Spark knows its size and can split the rows of a very common line in the join.
    known = LineRuns(docs.sparkSession, runs or f"{path}/runs")
    shared = counts.select("line") if known.all() is None else counts.select("line").union(known.all().select("line"))
    shared = write_table(shared, f"{path}/shared")
    repeated = write_table(held.join(shared, "line", "left_semi"), f"{path}/repeated")

    cuts = repeated.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    edges = [None, *sorted(set(cuts), reverse=True), None]
    for above, low in zip(edges, edges[1:], strict=False):
        batch = repeated if low is None else repeated.where(F.col("doc") > low)
        known.add(batch if above is None else batch.where(F.col("doc") <= above))
    drops = (repeated.join(known.all(), "line").where(F.col("doc") != F.col("keeper"))
             .groupBy(F.col("doc").alias("number")).agg(F.sort_array(F.collect_set("line")).alias("drops")))

    def stays(line: Column) -> Column:
        return (F.length(trimmed(line)) < min_chars) | ~found_in(line_hash(line_key(line)), F.col("drops"))

    joined = texts.withColumn("number", number).join(drops, "number", "left")
    kept = F.when(F.col("drops").isNull(), F.lit(None)).otherwise(F.filter(lines(text), stays))
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1
    return joined.select("doc", n_lines.cast("long").alias("n_lines"), kept.alias("kept")).select(
        "doc", "n_lines", (F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept"))).alias("n_dropped"),
        F.coalesce(F.array_join("kept", "\n"), text).alias("kept_text"))
