"""Hashtag trends and the mention graph of the stored feed.

Both jobs count each published message once. Tags and mentions are pulled
out of each delivery's text first (a per-row projection), so dropping
redeliveries shuffles only ids and short arrays, never the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.envelope import author
from feedlens.functions.timecols import utc_date
from feedlens.operators.search import feed_rows

# A hashtag or mention is '#' or '@' followed by ASCII word characters, as in the cleaner.
HASHTAG = r"#[A-Za-z0-9_]+"
MENTION = r"@([A-Za-z0-9_]+)"


def _first_delivery(rows: DataFrame, *cols: str) -> DataFrame:
    """One row per (topic, message_id): the earliest delivery's ``cols``."""
    first = F.min_by(F.struct(*cols), F.struct("received_at", *cols[:1]))
    return rows.groupBy("topic", "message_id").agg(first.alias("f")).select("topic", "message_id", "f.*")


def trending_hashtags(bus: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` most used hashtags per topic and UTC publish day.

    Tags are lower-cased; a message counts each use of a tag. Ranks order by
    uses descending, then tag in code-point order. The top ``k`` is taken first
    inside hash slices of each (topic, day) and then over the survivors, so a
    busy day never ranks all of its tags in one task.
    """
    rows = feed_rows(bus).select(
        "topic", "message_id", "received_at",
        F.regexp_extract_all(F.lower("text"), F.lit(HASHTAG), 0).alias("tags"),
        utc_date("publish_time").alias("day"),
    )
    messages = _first_delivery(rows, "tags", "day")
    counts = (
        messages.select("topic", "day", F.explode("tags").alias("tag"))
        .groupBy("topic", "day", "tag")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    order = [F.col("uses").desc(), F.col("tag").asc()]
    slice_ = F.pmod(F.xxhash64("tag"), F.lit(spread))
    local = counts.withColumn("r", F.row_number().over(Window.partitionBy("topic", "day", slice_).orderBy(*order)))
    ranked = local.where(F.col("r") <= k).drop("r").withColumn(
        "rank", F.row_number().over(Window.partitionBy("topic", "day").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "topic", "day", F.col("rank").cast("int"), "tag", F.col("uses").cast("long"))


def mention_graph(bus: DataFrame) -> DataFrame:
    """Who mentions whom: per (author, mentioned name), distinct messages and first and last publish times.

    Authors are the post's 'user' or the message's 'fromUser' (null is its own
    group); mentioned names are taken as written. A message mentioning a name
    twice counts once for that edge.
    """
    rows = feed_rows(bus).select(
        "topic", "message_id", "received_at",
        author("topic", "attributes").alias("author"),
        F.array_distinct(F.regexp_extract_all("text", F.lit(MENTION), 1)).alias("mentions"),
        "publish_time",
    )
    messages = _first_delivery(rows, "author", "mentions", "publish_time")
    return (
        messages.select("author", F.explode("mentions").alias("mentioned"), "publish_time")
        .groupBy("author", "mentioned")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("publish_time").alias("first_time"),
            F.max("publish_time").alias("last_time"),
        )
    )

