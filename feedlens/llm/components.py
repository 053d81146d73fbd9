"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.plans.workspace import write_table


def _larger(links: DataFrame, path: str) -> DataFrame:
    """Connect each node's larger neighbours to its smallest one (or itself).

    The smallest neighbours are written first: Spark can split the links of a
    node with very many of them only if neither side of a join is an aggregate.
    """
    both = links.union(links.select("b", "a"))
    least = write_table(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), path)
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _smaller(links: DataFrame, path: str) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    least = write_table(links.groupBy("a").agg(F.min("b").alias("m")), path)
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", "m"))


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for all nodes in ``links`` (``a``, ``b``).

    Alternates two steps that pull every node towards the smallest one it knows
    until all point to their root. Each round is written to ``path``, which cuts
    its lineage; the graph never leaves the cluster. Self-links and repeated
    links are harmless.
    """
    def tidy(rows: DataFrame, number: int) -> DataFrame:
        return write_table(rows.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                           .distinct(), f"{path}/round-{number}")

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current, number = tidy(links, 0), 0
    before = state(current)
    while before[0]:
        number += 1
        larger = _larger(current, f"{path}/larger-{number}")
        current = tidy(_smaller(larger, f"{path}/smaller-{number}"), number)
        if (now := state(current)) == before:
            break
        before = now
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
