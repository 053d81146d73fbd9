"""The archive keeps any topic as delivered, and its readers open only the folders of their topics."""

import datetime as dt
import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.plans import batch, streams
from feedlens.sources.tables import ARCHIVE_SCHEMA, BUS_SCHEMA, stream_folder
from feedlens.streaming import jobs

TOPICS = ["post", "", " ", "post ", "POST", "a/b=c", "50%", "__HIVE_DEFAULT_PARTITION__", "none", "ünï 💬", "x" * 300, "post", None]


@pytest.fixture
def odd_topics(spark, scratch):
    at = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(i, topic, b"text", {"user": "u"}, None, at, at) for i, topic in enumerate(TOPICS)]
    spark.createDataFrame(rows, BUS_SCHEMA).write.parquet(f"{scratch}/bus_messages.parquet")
    return scratch


def test_archive_keeps_every_topic(spark, odd_topics):
    landed = streams.archive_topic_stream(spark, odd_topics)
    assert {r.message_id: r.topic for r in landed.collect()} == dict(enumerate(TOPICS))


def test_quarantine_keeps_every_topic(spark, odd_topics):
    bad = {r.message_id: r.topic for r in batch.validate_bus_envelopes(spark, odd_topics).collect()}
    assert bad == {i: topic for i, topic in enumerate(TOPICS) if topic != "post"}


def test_rows_of_one_topic(spark, odd_topics):
    streams.archive_topic_stream(spark, odd_topics, out=f"{odd_topics}/out")
    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{odd_topics}/out/archive")
    for topic in filter(None, TOPICS):
        found = jobs.of_topics(archive, [topic])
        assert {r.message_id for r in found.collect()} == {i for i, t in enumerate(TOPICS) if t == topic}
        assert found.select(F.input_file_name()).distinct().count() == 1


def test_subscription_reads_its_topic_only_and_resumes_alone(spark, sf_small, scratch):
    bus = spark.read.parquet(f"{sf_small}/bus_messages.parquet")
    jobs.archive_stream(streams.bus_stream(spark, sf_small), f"{scratch}/archive", f"{scratch}/ck")
    unreadable = [p for p in glob.glob(f"{scratch}/archive/*/*/*.parquet") if "topic_key=t.post/" not in p]
    assert unreadable
    for part in unreadable:
        with open(part, "r+b") as f:
            f.write(b"made unreadable for this test")

    def follow(*names):
        archive = stream_folder(spark, f"{scratch}/archive", ARCHIVE_SCHEMA)
        subscriptions = [(name, "post") for name in names]
        jobs.subscribe(archive, subscriptions, f"{scratch}/received", f"{scratch}/checkpoints")
        return Counter((r.subscription, r.message_id) for r in jobs.received(spark, subscriptions, f"{scratch}/received").collect())

    posts = Counter(r.message_id for r in bus.where("topic = 'post'").collect())
    assert follow("first") == Counter({("first", i): n for i, n in posts.items()})
    both = follow("first", "second")
    assert both == Counter({(name, i): n for name in ("first", "second") for i, n in posts.items()})


def test_typed_feed_rows(spark, sf_small):
    from tests.brute import decode, get, load

    want = Counter((r["topic"], r["message_id"], get(r, "user" if r["topic"] == "post" else "fromUser"),
                    get(r, "toUser") if r["topic"] == "message" else None, decode(r["data"]), r["publish_time"].timestamp())
                   for r in load(sf_small, "bus_messages") if r["topic"] in ("post", "message"))
    feed = streams.stream_land_typed_feed(spark, sf_small).withColumn("publish_time", F.unix_micros("publish_time") / 1e6)
    assert Counter(map(tuple, feed.collect())) == want
