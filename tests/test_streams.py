"""Streaming jobs: they agree with batch results, and a restart from the checkpoint adds nothing."""

import glob
import os
import shutil
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedlens.plans import batch, streams
from feedlens.plans.workspace import run_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def rows(df):
    return Counter(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else
                         tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r) for r in df.collect())


def test_archive_keeps_every_delivery_and_restarts_cleanly(spark, tables):
    out = run_dir(spark, "test-archive")
    first = rows(streams.archive_topic_stream(spark, tables, out=out))
    bus = spark.read.parquet(os.path.join(tables, "bus_messages.parquet"))
    from feedlens.functions.timecols import utc_date
    assert first == rows(bus.withColumn("publish_date", utc_date("publish_time")))
    assert rows(streams.archive_topic_stream(spark, tables, out=out)) == first


def test_archive_splits_a_large_day_by_volume(spark, sf_small, scratch):
    ids = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(4000).cast("long")))
    busy_day = spark.read.parquet(f"{sf_small}/bus_messages.parquet").limit(1).withColumn("message_id", ids)
    busy_day.withColumn("data", F.sha2(F.col("message_id").cast("string"), 256).cast("binary")).repartition(8).write.parquet(
        f"{scratch}/bus_messages.parquet")
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000", "spark.sql.files.maxPartitionBytes": "100000"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, size in small.items():
            spark.conf.set(name, size)
        landed = streams.archive_topic_stream(spark, scratch)
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
    assert landed.count() == 4000
    assert len(landed.inputFiles()) == 8


def test_subscriptions_each_receive_their_topic(spark, tables):
    got = streams.subscribe_topic_stream(spark, tables)
    bus = spark.read.parquet(os.path.join(tables, "bus_messages.parquet"))
    subs = spark.read.parquet(os.path.join(tables, "subscriptions.parquet")).collect()
    counts = {r.subscription: r.n for r in got.groupBy("subscription").agg(F.count(F.lit(1)).alias("n")).collect()}
    for s in subs:
        assert counts.get(s.subscription, 0) == bus.where(F.col("topic") == s.topic).count()


def test_subscriptions_ignore_uncommitted_files(spark, sf_small):
    out = run_dir(spark, "test-leftovers")
    received = streams.subscribe_topic_stream(spark, sf_small, out=out)
    name, before = received.first().subscription, received.count()
    # What a crashed task leaves behind: a file that no batch committed.
    received.drop("subscription").write.mode("append").parquet(f"{out}/left")
    for part in glob.glob(f"{out}/left/*.parquet"):
        shutil.copy(part, f"{out}/received/{name}/")
    assert streams.subscribe_topic_stream(spark, sf_small, out=out).count() == before


def test_missing_output_is_an_error(spark, scratch):
    from feedlens.streaming import jobs

    with pytest.raises(AnalysisException):
        jobs.deduped_table(spark, f"{scratch}/nothing")


def test_interval_search_sums_to_stored_count(spark, tables):
    out = run_dir(spark, "test-intervals")
    report = streams.stream_search_topics(spark, tables, out=out)
    first = rows(report)
    totals = {r.topic: r.n for r in report.groupBy("topic").agg(F.sum("occurrences").alias("n")).collect()}
    stored = {r.topic: r.occurrences for r in batch.search_word_count(spark, tables).collect()}
    assert totals == {"post": stored["post"], "message": stored["message"]}
    span = report.agg(F.min("interval_start"), F.max("interval_start"), F.count(F.lit(1))).first()
    assert span[2] == 2 * ((span[1] - span[0]).total_seconds() // 2 + 1)
    assert report.groupBy("topic", "interval_start").count().where("count > 1").count() == 0
    assert rows(streams.stream_search_topics(spark, tables, out=out)) == first


def test_batch_counts_sum_to_stored_count(spark, tables):
    got = streams.stream_search_batch_counts(spark, tables).agg(F.sum("occurrences")).first()[0]
    stored = {r.topic: r.occurrences for r in batch.search_word_count(spark, tables).collect()}
    assert got == stored["all"]


def test_stream_dedupe_equals_batch_dedupe(spark, tables):
    out = run_dir(spark, "test-dedupe")
    streamed = rows(streams.stream_dedupe_deliveries(spark, tables, out=out))
    assert streamed == rows(batch.dedupe_deliveries(spark, tables))
    assert rows(streams.stream_dedupe_deliveries(spark, tables, out=out)) == streamed


def test_saved_searches_get_each_match_once(spark, tables):
    from tests.brute import decode, get, load, occurrences

    want = set()
    for term in load(tables, "search_terms"):
        for r in load(tables, "bus_messages") if term["word"] else ():
            if r["topic"] in (term["topics"] or []) and occurrences(decode(r["data"]), term["word"]):
                user = get(r, {"post": "user", "message": "fromUser"}.get(r["topic"]))
                want.add((term["term_id"], r["topic"], r["message_id"], user, decode(r["data"]), r["publish_time"].replace(tzinfo=None)))
    out = run_dir(spark, "test-saved-searches")
    for _ in range(2):
        got = [tuple(r) for r in streams.stream_saved_searches(spark, tables, out=out).collect()]
        assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("few", [0, 1_000])
def test_texts_meet_saved_words_once_each(spark, monkeypatch, few):
    from feedlens.operators import search

    monkeypatch.setattr(search, "FEW_WORDS", few)
    texts = ["the other\nthe", "a \U0001f600b", "no match", "", " été", "x" * 50 + "yz"]  # made up for this test
    words = ["THE", "the", "e", "\U0001f600", "\U0001f600B", "r\nt", "h m", " ", "", None, "ÉTÉ", "xyz", "yz", "zz"]
    posts = spark.createDataFrame([("post", t) for t in texts] + [("user", "the")], "topic string, text string")
    terms = spark.createDataFrame([(i, w, ["post", "message", "post"]) for i, w in enumerate(words)],
                                  "term_id long, word string, topics array<string>")
    found = search.match_words(posts, "text", terms)
    want = {(t, w.lower()) for t in texts for w in words if w and any(w.lower() in token for token in t.split(" "))}
    assert sorted((r.text, r.needle) for r in found.collect()) == sorted(want)
    # A few words are looked for in the texts as they are, without a row for every group of characters.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert ("regexp_extract_all" in plan) == (few == 0)


def test_member_directory_keeps_latest_record(spark, tables):
    from tests.brute import decode, get, load, parse_int

    best = {}
    for r in load(tables, "bus_messages"):
        name = decode(r["data"]) if r["topic"] == "user" else None
        if not name:
            continue
        age = parse_int(get(r, "age"))
        key = (r["publish_time"], r["message_id"], age is not None, age or 0)
        if name not in best or key > best[name][0]:
            best[name] = (key, age)
    got = {r.name: (r.message_id, r.age) for r in streams.upsert_member_directory(spark, tables).collect()}
    assert got == {n: (k[1], age) for n, (k, age) in best.items()}


def test_minute_counts_and_typed_feed(spark, tables):
    from feedlens.functions.timecols import floor_to_seconds

    bus = spark.read.parquet(os.path.join(tables, "bus_messages.parquet"))
    want = bus.groupBy("topic", floor_to_seconds("publish_time", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("deliveries"))
    assert rows(streams.stream_topic_minute_counts(spark, tables)) == rows(want)
    feed = streams.stream_land_typed_feed(spark, tables)
    assert feed.count() == bus.where(F.col("topic").isin("post", "message")).count()


@pytest.fixture(scope="module")
def landed_in_slices(spark, data_root, tmp_path_factory):
    """The small bus landed as three files in arrival order, so streams run several micro-batches."""
    import time

    from pyspark.sql import Window

    folder = str(tmp_path_factory.mktemp("bus-slices") / "bus")
    bus = spark.read.parquet(os.path.join(data_root, "sf0.001", "bus_messages.parquet"))
    sliced = bus.withColumn("slice", F.ntile(3).over(Window.orderBy("received_at", "message_id")))
    for i in range(1, 4):
        sliced.where(F.col("slice") == i).drop("slice").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    return bus, sliced, folder


def test_streams_over_several_batches(spark, landed_in_slices, tmp_path):
    from feedlens.operators.bus import dedupe_deliveries, latest_per_name, member_records
    from feedlens.operators.search import matching_rows
    from feedlens.sources.tables import BUS_SCHEMA, stream_folder
    from feedlens.streaming import jobs
    from feedlens.functions.text import decode_utf8, word_occurrences

    bus, sliced, folder = landed_in_slices
    out = str(tmp_path)

    def stream():
        return stream_folder(spark, folder, BUS_SCHEMA, max_files_per_trigger=1)

    jobs.dedupe_stream(stream(), f"{out}/dedupe", f"{out}/dedupe-ck")
    assert spark.read.parquet(f"{out}/dedupe").select("batch_id").distinct().count() == 3
    assert rows(jobs.deduped_table(spark, f"{out}/dedupe")) == rows(dedupe_deliveries(bus))

    terms = spark.createDataFrame([(1, "The", ["post", "message"]), (2, "zz", ["post"]), (3, "", ["post"])],
                                  "term_id long, word string, topics array<string>")
    jobs.pass_on_matches(stream(), terms, f"{out}/matches", f"{out}/matches-ck")
    matches = matching_rows(bus, terms).drop("content")
    assert rows(jobs.passed_on_matches(spark, f"{out}/matches")) == rows(matches)
    # Batches without any match leave nothing behind that a later batch could trip over.
    jobs.pass_on_matches(stream(), terms.where("term_id = 3"), f"{out}/no-matches", f"{out}/no-matches-ck")
    assert jobs.passed_on_matches(spark, f"{out}/no-matches").count() == 0

    jobs.batch_search_counts(stream(), "the", ["post", "message"], f"{out}/batches", f"{out}/batches-ck")
    per_batch = sorted((r.batch_id, r.occurrences) for r in jobs.batch_search_report(spark, f"{out}/batches").collect())
    occ = word_occurrences(decode_utf8("data"), "the")
    per_slice = sorted((r.slice - 1, r.n) for r in sliced.where(F.col("topic").isin("post", "message"))
                       .groupBy("slice").agg(F.sum(occ).alias("n")).collect())
    assert per_batch == per_slice

    jobs.search_intervals(stream(), "the", ["post", "message"], f"{out}/partials", f"{out}/partials-ck")
    jobs.search_intervals(stream(), "the", ["post", "message"], f"{out}/partials", f"{out}/partials-ck")
    totals = jobs.interval_report(spark, f"{out}/partials", ["post", "message"]).groupBy("topic").agg(
        F.sum("occurrences").alias("n"))
    want = bus.where(F.col("topic").isin("post", "message")).groupBy("topic").agg(F.sum(occ).alias("n"))
    assert rows(totals) == rows(want)

    members = rows(latest_per_name(member_records(bus)))
    for fan in (2, 3, 8):
        place = f"{out}/directory-{fan}"
        jobs.upsert_members(stream(), place, f"{place}-ck", fan=fan)
        assert rows(jobs.member_directory(spark, place)) == members


def test_live_search_runs_until_stopped(spark, data_root, tmp_path):
    from feedlens.sources.tables import BUS_SCHEMA, stream_table
    from feedlens.streaming import jobs

    tables = os.path.join(data_root, "sf0.001")
    out = str(tmp_path)
    query = jobs.search_intervals(stream_table(spark, tables, "bus_messages", BUS_SCHEMA), "the",
                                  ["post", "message"], f"{out}/partials", f"{out}/ck", every="2 seconds")
    try:
        assert query.isActive
        query.processAllAvailable()
        live = jobs.interval_report(spark, f"{out}/partials", ["post", "message"]).agg(F.sum("occurrences")).first()[0]
    finally:
        query.stop()
    stored = {r.topic: r.occurrences for r in batch.search_word_count(spark, tables).collect()}
    assert live == stored["all"]
