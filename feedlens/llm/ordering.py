"""Numbering rows in a global order without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.plans.workspace import write_table

ROW_BITS = 33  # monotonically_increasing_id: partition number above, row number below


def numbered(df: DataFrame, order: list[Column], path: str) -> DataFrame:
    """``df`` with ``position`` (from 0 in the given order) and ``total`` (all rows).

    Rows are sorted by range and written to ``path`` with their partition and
    place in it; only one count per partition is summed up centrally. Rows that
    are equal in ``order`` get neighbouring positions in any order.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = write_table(placed.withColumn("place", F.monotonically_increasing_id()), path)
    stored = stored.withColumn("part", F.shiftright("place", ROW_BITS))
    parts = stored.groupBy("part").agg(F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
                          F.sum("rows").over(Window.partitionBy()).alias("total"))
    # One row per partition of the sort, so small at any size of the input.
    return (stored.join(F.broadcast(starts), "part")
            .withColumn("position", F.col("start") + F.col("place").bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
            .drop("part", "place", "start"))
