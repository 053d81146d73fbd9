"""Exact percentiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAND_BITS = 20


def exact_percentiles(rows: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int]) -> DataFrame:
    """Per group of ``keys``, columns ``p50`` and so on: percentiles of the long column ``value``.

    A percentile is the smallest value such that at least that percentage of
    the group's values are no larger. Values are first counted in bands of 2^20
    neighbouring ones; only the bands that hold a percentile are then ranked
    value by value. So no window holds more than a million rows beyond one per
    band, however large a group is. Keys and values are not null.
    """
    banded = rows.select(*keys, value, F.shiftright(value, BAND_BITS).alias("band"))
    group = Window.partitionBy(*keys)
    bands = banded.groupBy(*keys, "band").agg(F.count(F.lit(1)).alias("n")).select(
        *keys, "band", F.sum("n").over(group).alias("total"), F.sum("n").over(group.orderBy("band")).alias("through"), "n")
    places = F.array(*(F.struct(F.lit(p).alias("percent"), F.expr(f"(total * {p} + 99) div 100").alias("place"))
                       for p in percents))
    wanted = bands.select(*keys, "band", "through", (F.col("through") - F.col("n")).alias("before"), F.inline(places)).where(
        (F.col("place") > F.col("before")) & (F.col("place") <= F.col("through")))
    near = banded.join(wanted, [*keys, "band"]).groupBy(*keys, "percent", "place", "before", value).agg(
        F.count(F.lit(1)).alias("n"))
    rank = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "percent").orderBy(value))
    found = near.withColumn("rank", rank).where(F.col("rank") >= F.col("place"))
    return found.groupBy(*keys).agg(*(F.min(F.when(F.col("percent") == p, F.col(value))).alias(f"p{p}") for p in percents))
