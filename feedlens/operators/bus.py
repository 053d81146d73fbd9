"""Batch jobs over the landed bus archive.

The archive holds one row per delivery: redeliveries repeat a message with a
later ``received_at`` and some rows are written twice whole. Jobs that count
messages deduplicate on ``(topic, message_id)`` first; jobs that count
deliveries do not. Every aggregate here is map-side combined, so a very
active author or a hot token costs one partial row per partition, not a hot
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.envelope import (
    MESSAGE,
    POST,
    REQUIRED_ATTRIBUTES,
    TOPICS,
    USER,
    INT_TEXT,
    author,
    parse_int,
    wire_record,
)
from feedlens.functions.text import decode_utf8
from feedlens.functions.timecols import seconds_between, utc_date
from feedlens.operators.percentiles import exact_percentiles
from feedlens.operators.search import FEED_TOPICS, feed_rows
from feedlens.plans.workspace import write_table
from feedlens.sources.tables import BUS_COLUMNS


def decode_payload(bus: DataFrame) -> DataFrame:
    """Every envelope's payload as text; invalid bytes become U+FFFD, never an error."""
    return bus.select("message_id", "topic", decode_utf8("data").alias("text"))


def decode_users(bus: DataFrame) -> DataFrame:
    """'user' envelopes as typed users: name and an integer age (null unless it parses exactly)."""
    return bus.where(F.col("topic") == USER).select(
        "message_id",
        decode_utf8("data").alias("name"),
        parse_int(F.col("attributes").getItem("age")).alias("age"),
        "publish_time",
    )


def decode_posts(bus: DataFrame) -> DataFrame:
    """'post' envelopes as typed posts: text and author."""
    return bus.where(F.col("topic") == POST).select(
        "message_id",
        decode_utf8("data").alias("text"),
        F.col("attributes").getItem("user").alias("from_user"),
        "publish_time",
    )


def decode_messages(bus: DataFrame) -> DataFrame:
    """'message' envelopes as typed direct messages: sender, recipient and text."""
    return bus.where(F.col("topic") == MESSAGE).select(
        "message_id",
        F.col("attributes").getItem("fromUser").alias("from_user"),
        F.col("attributes").getItem("toUser").alias("to_user"),
        decode_utf8("data").alias("text"),
        "publish_time",
    )


def wire_json(bus: DataFrame) -> DataFrame:
    """Each envelope as the outbound JSON record: base64 payload plus attribute object."""
    b64, wire = wire_record("data", "attributes")
    return bus.select("message_id", "topic", b64.alias("data_base64"), wire.alias("wire"))


def envelope_problems(topic=None, data=None, attrs=None):
    """The failed envelope rules of a row, in a fixed order, as array<string>."""
    topic = F.col("topic") if topic is None else topic
    data = F.col("data") if data is None else data
    attrs = F.col("attributes") if attrs is None else attrs
    known = F.coalesce(topic.isin(list(TOPICS)), F.lit(False))
    missing = F.lit(False)
    for t, keys in REQUIRED_ATTRIBUTES.items():
        lacks = F.lit(False)
        for k in keys:
            lacks = lacks | ~F.map_contains_key(attrs, F.lit(k))
        missing = missing | ((topic == t) & lacks)
    age = attrs.getItem("age")
    bad_age = (topic == USER) & age.isNotNull() & (~age.rlike(INT_TEXT) | age.try_cast("int").isNull())
    checks = [
        ("unknown_topic", ~known),
        ("null_data", data.isNull()),
        ("invalid_utf8", data.isNotNull() & ~F.is_valid_utf8(data.cast("string"))),
        ("null_attributes", attrs.isNull()),
        ("missing_attribute", known & attrs.isNotNull() & missing),
        ("bad_age", F.coalesce(bad_age, F.lit(False))),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())


def check_envelopes(bus: DataFrame) -> DataFrame:
    """Every bus row with ``reasons``: the envelope rules it fails, empty when it passes."""
    return bus.withColumn("reasons", envelope_problems())


def dedupe_deliveries(bus: DataFrame) -> DataFrame:
    """One row per (topic, message_id): its first delivery, the earliest ``received_at``.

    Deliveries of one message agree on every other column; should two
    deliveries tie on ``received_at``, a hash of the remaining columns breaks the
    tie, so the choice never depends on partitioning.
    """
    rest = [c for c in BUS_COLUMNS if c not in ("topic", "message_id")]
    order = F.struct("received_at", F.xxhash64("data", "ordering_key", "publish_time", F.to_json("attributes")))
    return bus.groupBy("topic", "message_id").agg(F.min_by(F.struct(*rest), order).alias("d")).select(
        *[F.col(c) if c in ("topic", "message_id") else F.col(f"d.{c}").alias(c) for c in BUS_COLUMNS]
    )


def late_delivery_report(bus: DataFrame, late_after: float = 60.0) -> DataFrame:
    """Per topic and UTC publish day: deliveries, those later than ``late_after`` seconds, longest delay."""
    delay = seconds_between("publish_time", "received_at")
    return (
        bus.select("topic", utc_date("publish_time").alias("day"), delay.alias("delay"))
        .groupBy("topic", "day")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count(F.when(F.col("delay") > F.lit(float(late_after)), True)).alias("late"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def author_post_activity(bus: DataFrame) -> DataFrame:
    """Distinct posts and their characters per author and UTC publish day.

    Messages are first reduced to one row per (author, day, message_id), so
    redeliveries and repeated rows count once; that step is keyed by message id
    and therefore spreads evenly even when one author writes a large share of
    all posts. The second aggregate is combined map-side.
    """
    posts = bus.where(F.col("topic") == POST).select(
        F.col("attributes").getItem("user").alias("author"),
        utc_date("publish_time").alias("day"),
        "message_id",
        F.coalesce(F.length(decode_utf8("data")), F.lit(0)).alias("chars"),
    )
    distinct = posts.groupBy("author", "day", "message_id").agg(F.max("chars").alias("chars"))
    return distinct.groupBy("author", "day").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("chars").cast("long").alias("chars"))


def direct_message_pairs(bus: DataFrame) -> DataFrame:
    """Distinct direct messages per (sender, recipient) with first and last publish times."""
    messages = bus.where(F.col("topic") == MESSAGE).select(
        F.col("attributes").getItem("fromUser").alias("from_user"),
        F.col("attributes").getItem("toUser").alias("to_user"),
        "message_id",
        "publish_time",
    )
    distinct = messages.groupBy("from_user", "to_user", "message_id").agg(
        F.min("publish_time").alias("first_time"), F.max("publish_time").alias("last_time"))
    return distinct.groupBy("from_user", "to_user").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def approx_distinct_authors(bus: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per topic and UTC publish day (HyperLogLog++ sketches)."""
    return (
        bus.where(F.col("topic").isin(list(FEED_TOPICS)))
        .select("topic", utc_date("publish_time").alias("day"), author("topic", "attributes").alias("author"))
        .groupBy("topic", "day")
        .agg(F.approx_count_distinct("author", rsd).alias("authors"))
    )


def approx_text_length_quantiles(bus: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of decoded text length per topic."""
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (
        bus.where(F.col("topic").isin(list(FEED_TOPICS)) & F.col("data").isNotNull())
        .select("topic", F.length(decode_utf8("data")).alias("length"))
        .groupBy("topic")
        .agg(q.alias("q"))
        .select("topic", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def heavy_tokens(bus: DataFrame, share: float = 0.001) -> DataFrame:
    """Tokens making up at least ``share`` of each topic's space-separated tokens, with counts.

    Token counts are combined map-side, so a hot token costs one row per
    partition; the per-topic totals are a tiny aggregate joined back by topic.
    The counts are exact, which satisfies any approximate bound.
    """
    tokens = feed_rows(bus).select(
        "topic", F.explode(F.filter(F.split(F.lower("text"), " ", -1), lambda t: t != "")).alias("token"))
    counts = tokens.groupBy("topic", "token").agg(F.count(F.lit(1)).alias("occurrences"))
    totals = counts.groupBy("topic").agg(F.sum("occurrences").alias("n"))
    return (
        counts.join(F.broadcast(totals), "topic")
        .where(F.col("occurrences") >= F.col("n") * F.lit(share))
        .select("topic", "token", "occurrences")
    )


def member_records(bus: DataFrame) -> DataFrame:
    """'user' envelopes with a non-empty name, as directory records."""
    return bus.where(F.col("topic") == USER).select(
        decode_utf8("data").alias("name"),
        parse_int(F.col("attributes").getItem("age")).alias("age"),
        "publish_time",
        "message_id",
    ).where(F.col("name").isNotNull() & (F.col("name") != ""))


def latest_per_name(records: DataFrame) -> DataFrame:
    """One record per name: the latest publish_time, ties to the larger message_id (then the larger age)."""
    newest = F.max_by(F.struct("age", "publish_time", "message_id"), F.struct("publish_time", "message_id", "age"))
    return records.groupBy("name").agg(newest.alias("r")).select("name", "r.age", "r.publish_time", "r.message_id")


def audit_subscriptions(bus: DataFrame, subscriptions: DataFrame, acks: DataFrame) -> DataFrame:
    """Per subscription: its topic's messages by whether they were acknowledged and delivered again.

    A message was delivered again when its rows differ in ``received_at``. Only
    acknowledged messages are joined to subscriptions; the others follow from
    each topic's totals, so messages are not repeated for every subscription.
    """
    messages = bus.groupBy("topic", "message_id").agg(
        F.max("received_at").alias("last"), (F.min("received_at") < F.max("received_at")).alias("again"))
    totals = messages.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), F.count_if("again").alias("redelivered"))
    acked = (
        acks.groupBy("subscription", "message_id").agg(F.min("acked_at").alias("acked_at"))
        .join(subscriptions.select("subscription", "topic"), "subscription")
        .join(messages, ["topic", "message_id"])
        .groupBy("subscription")
        .agg(F.count(F.lit(1)).alias("acked"), F.count_if("again").alias("acked_again"),
             F.count_if(F.col("again") & (F.col("last") > F.col("acked_at"))).alias("redelivered_after_ack"))
    )
    joined = subscriptions.select("subscription", "topic").join(totals, "topic", "left").join(acked, "subscription", "left")
    joined = joined.na.fill(0)
    unacked_again = F.col("redelivered") - F.col("acked_again")
    return joined.select(
        "subscription", "topic", "messages", "acked", unacked_again.alias("unacked_redelivered"),
        (F.col("messages") - F.col("acked") - unacked_again).alias("unacked_not_redelivered"), "redelivered_after_ack")


def ack_delays(bus: DataFrame, subscriptions: DataFrame, acks: DataFrame, path: str) -> DataFrame:
    """Per subscription and UTC day of first delivery: messages, acknowledged ones and how long these took, in seconds.

    A delay runs from a message's first delivery to its first acknowledgement.
    As in ``audit_subscriptions``, only acknowledged messages are joined to
    subscriptions. First deliveries and delays are written to ``path``.
    """
    firsts = write_table(bus.groupBy("topic", "message_id").agg(F.min("received_at").alias("received_at")), f"{path}/firsts")
    firsts = firsts.withColumn("day", utc_date("received_at"))
    followed = subscriptions.select("subscription", "topic")
    delays = write_table(
        acks.groupBy("subscription", "message_id").agg(F.min("acked_at").alias("acked_at"))
        .join(followed, "subscription").join(firsts, ["topic", "message_id"])
        .select("subscription", "day", (F.unix_micros("acked_at") - F.unix_micros("received_at")).alias("delay")),
        f"{path}/delays")
    keys = ["subscription", "day"]
    acked = delays.groupBy(*keys).agg(F.count(F.lit(1)).alias("acked"), F.max("delay").alias("longest"))
    messages = firsts.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("messages"))
    joined = (followed.join(messages, "topic").join(acked, keys, "left")
              .join(exact_percentiles(delays, keys, "delay", [50, 99]), keys, "left"))
    return joined.select(
        *keys, "messages", F.coalesce("acked", F.lit(0).cast("long")).alias("acked"),
        *((F.col(c) / F.lit(1e6)).alias(name) for c, name in
          [("p50", "median_seconds"), ("p99", "p99_seconds"), ("longest", "max_seconds")]))
