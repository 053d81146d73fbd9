"""Who uses the feed: members' ages, whether users stay, and their influence through direct messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.envelope import author
from feedlens.functions.timecols import utc_date
from feedlens.operators.search import FEED_TOPICS
from feedlens.plans.workspace import write_table


def member_age_profile(directory: DataFrame, members: DataFrame) -> DataFrame:
    """Users of a member directory (``name``, ``age``) per ten-year age band and UTC month of joining.

    A user joined when the first of the ``members`` with exactly that name did.
    Ages outside 0 to 79 and unknown names have a null band or month.
    """
    joined = members.where(F.col("name").isNotNull()).groupBy("name").agg(F.min("joined_at").alias("joined_at"))
    band = F.when(F.col("age").between(0, 79), F.col("age") - F.col("age") % 10)
    month = F.trunc(utc_date("joined_at"), "month")
    return (
        directory.select("name", "age").join(joined, "name", "left")
        .groupBy(band.cast("int").alias("age_band"), month.alias("join_month"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def rank_users(pairs: DataFrame, path: str, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Influence of every user in ``pairs`` (``from_user``, ``to_user``, ``messages``), by PageRank.

    A user passes its rank on to those it writes to, in proportion to the
    messages sent; the rank of users who write to nobody is spread over all.
    Rounds repeat until no rank changes by more than the share ``tolerance``.
    Each round's ranks are written to ``path``, so a lost executor costs one
    round at most. Pairs with a null name or the same name twice are ignored.
    Returns user, rank, received (messages) and senders.
    """
    pairs = pairs.where("from_user <> to_user").select("from_user", "to_user", "messages")
    sent = pairs.groupBy("from_user").agg(F.sum("messages").alias("sent"))
    links = write_table(pairs.join(sent, "from_user").select(
        F.col("from_user").alias("user"), "to_user", "messages", (F.col("messages") / F.col("sent")).alias("share")),
        f"{path}/links")
    ends = links.select("user", F.lit(1).alias("writes"), F.lit(0).alias("messages"), F.lit(0).alias("sender")).union(
        links.select("to_user", F.lit(0), "messages", F.lit(1)))
    users = write_table(ends.groupBy("user").agg(
        (F.max("writes") == 1).alias("writes"), F.sum("messages").cast("long").alias("received"),
        F.sum("sender").cast("long").alias("senders")), f"{path}/users")
    n = users.count()
    ranks, change, number = users.withColumn("rank", F.lit(1.0 / max(n, 1))), float(n > 0), 0
    while change > tolerance:
        number += 1
        idle = ranks.where(~F.col("writes")).agg(F.sum("rank")).first()[0] or 0.0
        passed = links.join(ranks.select("user", "rank"), "user").groupBy(F.col("to_user").alias("user")).agg(
            F.sum(F.col("rank") * F.col("share")).alias("passed"))
        rank = (1 - damping + damping * idle) / n + damping * F.coalesce("passed", F.lit(0.0))
        ranks = write_table(ranks.withColumnRenamed("rank", "before").join(passed, "user", "left").select(
            "user", "writes", "received", "senders", rank.alias("rank"), "before"), f"{path}/round-{number}")
        change = ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0]
        ranks = ranks.drop("before")
    return ranks.select("user", "rank", "received", "senders")


def user_retention(bus: DataFrame) -> DataFrame:
    """Of the users who first published in a week, how many publish again in each later week.

    Weeks start on Monday, UTC. Every week from a group's first to the last one
    with any post or message has a row, 0 when nobody of the group was active.
    """
    rows = bus.where(F.col("topic").isin(list(FEED_TOPICS))).select(
        author("topic", "attributes").alias("author"), F.trunc(utc_date("publish_time"), "week").alias("week"))
    active = rows.where("author IS NOT NULL").groupBy("author").agg(F.collect_set("week").alias("weeks"))
    since = F.transform("weeks", lambda week: (F.date_diff(week, F.array_min("weeks")) / 7).cast("int"))
    counts = active.select(F.array_min("weeks").alias("first_week"), F.array_max("weeks").alias("last_week"),
                           F.explode(since).alias("weeks_after"))
    counts = counts.groupBy("first_week", "weeks_after").agg(F.count(F.lit(1)).alias("active"), F.max("last_week").alias("last_week"))
    # From here on there is at most one row per pair of weeks.
    groups = counts.groupBy("first_week").agg(F.max(F.when(F.col("weeks_after") == 0, F.col("active"))).alias("users"))
    last = counts.agg(F.max("last_week").alias("last_week"))
    grid = groups.join(F.broadcast(last)).select("first_week", "users", F.explode(F.sequence(
        F.lit(0), (F.date_diff("last_week", "first_week") / 7).cast("int"))).alias("weeks_after"))
    return grid.join(counts.drop("last_week"), ["first_week", "weeks_after"], "left").select(
        "first_week", "weeks_after", "users", F.coalesce("active", F.lit(0).cast("long")).alias("active"))
