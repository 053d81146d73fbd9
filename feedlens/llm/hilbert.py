"""Shards along a Hilbert curve over several metadata columns.

Source, language and size are quantised to a grid, rows are sorted by their
cell's place on the Hilbert curve, and the sorted run is cut into shards of
equal row counts. Neighbours on the curve are close in every dimension, so each
shard covers a small range of each column and readers skip most files whichever
column they filter on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.ordering import numbered
from feedlens.llm.textcols import bind

BITS = 6


def curve_index(axes: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of the cell whose coordinates, below ``2**bits``, are ``axes``.

    Skilling's transform: undo the turns of the curve from the highest bit down,
    Gray-code the coordinates, then interleave their bits.
    """
    n = len(axes)
    levels = F.array(*(F.lit(1 << b).cast("long") for b in range(bits - 1, 0, -1)))

    def turn(cell: Column, level: Column) -> Column:
        x = [cell[i] for i in range(n)]
        for i in range(n):
            mirrored = x[i].bitwiseAND(level) != 0
            swap = x[0].bitwiseXOR(x[i]).bitwiseAND(level - 1)
            first = x[0].bitwiseXOR(F.when(mirrored, level - 1).otherwise(swap))
            if i:
                x[i] = F.when(mirrored, x[i]).otherwise(x[i].bitwiseXOR(swap))
                x[0] = first
            else:
                x[0] = F.when(mirrored, first).otherwise(x[0])
        return F.array(*x)

    def gray(cell: Column) -> Column:
        return F.array(*(reduce(Column.bitwiseXOR, [cell[j] for j in range(i + 1)]) for i in range(n)))

    def last_flips(cell: Column) -> Column:
        return F.aggregate(levels, F.lit(0).cast("long"), lambda flips, level: F.when(
            cell[n - 1].bitwiseAND(level) != 0, flips.bitwiseXOR(level - 1)).otherwise(flips))

    def interleave(cell: Column) -> Column:
        picked = [F.shiftright(cell[i], b).bitwiseAND(F.lit(1).cast("long")) * (1 << (b * n + n - 1 - i))
                  for b in range(bits) for i in range(n)]
        return reduce(Column.__add__, picked)

    turned = F.aggregate(levels, F.array(*(a.cast("long") for a in axes)), turn)
    return bind(turned, lambda t: bind(gray(t), lambda g: bind(last_flips(g), lambda flips: interleave(
        F.transform(g, lambda x: x.bitwiseXOR(flips))))))


def _ranks(rows: DataFrame, column: str, bits: int) -> DataFrame:
    """One row: where each grid coordinate of ``column`` starts, as an array ``<column>_starts`` of (value, rank).

    Coordinates keep the order of values, nulls last, and are spread by row
    counts, so a frequent value gets a wide range. Works on one row per distinct
    value; the array has at most ``2**bits`` + 1 entries.
    """
    counts = rows.groupBy(column).agg(F.count("*").alias("n"))
    below = Window.orderBy(F.col(column).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    share = F.coalesce(F.sum("n").over(below), F.lit(0)) / F.sum("n").over(Window.partitionBy())
    ranks = counts.select(F.col(column).alias("value"), F.floor(share * (1 << bits)).alias("rank"))
    starts = ranks.groupBy("rank", F.col("value").isNull()).agg(F.min("value").alias("value"))
    return starts.agg(F.collect_list(F.struct("value", "rank")).alias(f"{column}_starts"))


def _rank(column: str) -> Column:
    value = F.col(column)
    reached = F.filter(f"{column}_starts", lambda s: F.when(value.isNull(), s["value"].isNull())
                       .otherwise(F.coalesce(s["value"] <= value, F.lit(False))))
    return F.array_max(F.transform(reached, lambda s: s["rank"]))


def text_size(text: Column) -> Column:
    """Bytes of a text and its header of 16 bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def text_checksum(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")))


def write_shards(docs: DataFrame, path: str, shards: int = 40, bits: int = BITS) -> DataFrame:
    """Write every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``) to a shard, cut from the curve.

    Shard k is the folder ``shards/shard=k`` under ``path``, k from 0 to
    ``shards`` - 1. Its files hold all columns of ``docs`` as the struct doc, size, cell (place on
    the curve) and slot (place in the shard, from 0), in slot order. Returns the
    written shards, read back. Shards differ by at most one row. The sorted
    documents go to ``path`` too.

    A null text has size 16 and checksum 0. Null languages and sources sort
    last. Rows with equal metadata lie side by side, equal texts next to each
    other; repeated rows and rows without an id each get a slot. Fewer rows than
    shards leave some shards empty, an empty table gives no rows. Columns of any
    other name are kept.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), "doc_id", "lang", "source",
                       text_size(F.col("text")).alias("size"), text_checksum(F.col("text")).alias("text_crc32"))
    top = (1 << bits) - 1
    # Quarter powers of two, so that the grid suits sizes from a few bytes to many megabytes.
    size_rank = F.least(F.floor((F.log2("size") - 4) * 4), F.lit(top)).cast("long")
    for column in ("source", "lang"):
        rows = rows.join(F.broadcast(_ranks(docs, column, bits)))  # one row, so the texts stay where they are
    cells = rows.withColumn("cell", curve_index([_rank("source"), _rank("lang"), size_rank], bits))
    order = [F.col("cell"), F.col("source"), F.col("lang"), F.col("text_crc32"), F.col("size"), F.col("doc_id")]
    placed = numbered(cells.drop("source_starts", "lang_starts"), order, f"{path}/sorted")
    placed = placed.withColumn("shard", F.expr(f"position * {shards} div total").cast("int"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    full = placed.select("doc", "size", "cell", (F.col("position") - first).alias("slot"), "shard")
    # Sorted rows of a shard already lie together, so each task writes few files and nothing is exchanged again.
    full.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(f"{path}/shards")
    return docs.sparkSession.read.schema(full.schema).parquet(f"{path}/shards")
