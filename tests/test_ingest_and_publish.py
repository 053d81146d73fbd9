"""CSV record parsing, corpus row checks and publishing."""

import base64
import glob
import json
import os
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from feedlens.operators import publish
from feedlens.plans import batch
from feedlens.sources.csv_lines import parse_csv_records
from feedlens.sources.transport import FolderTransport, RequestWriter
from tests.brute import decode, load

# Made-up CSV records, clean and dirty, in the corpus layout label,id,date,query,user,text.
LINES = [
    (1, '\ufeff"4","11","Sun Mar 01 14:49:46 PDT 2026","NO_QUERY","ann","hi, ""you""\nthere"'),
    (2, '"0","12","d","q","bo","plain"\r'),
    (3, '0,13,d,q,cy,unquoted text'),
    (4, '"","14","d","q","di","no label"'),
    (5, '"4","15","d","q","ed"'),
    (6, '"4","16","d","q","fi","x","extra"'),
    (7, '"positive","17","d","q","gu","bad label"'),
    (8, '" 4","18","d","q","ha","spaced label"'),
    (9, '"4","1x9","d","q","io","bad id"'),
    (10, ''),
    (11, '"-3","20","d","q","jo",""'),
    (12, '"4.0","21","d","q","ka","fraction"'),
    (13, '"99999999999","22","d","q","li","too big"'),
]


def test_parse_csv_records(spark):
    lines = spark.createDataFrame(LINES, "line_no long, line string")
    typed, quarantined = parse_csv_records(lines)
    got = {r.line_no: tuple(r)[1:] for r in typed.collect()}
    assert got == {
        1: (4, 11, "Sun Mar 01 14:49:46 PDT 2026", "NO_QUERY", "ann", 'hi, "you"\nthere'),
        2: (0, 12, "d", "q", "bo", "plain"),
        3: (0, 13, "d", "q", "cy", "unquoted text"),
        4: (None, 14, "d", "q", "di", "no label"),
        11: (-3, 20, "d", "q", "jo", ""),
    }
    bad = {r.line_no: r.reasons for r in quarantined.collect()}
    assert bad == {5: ["field_count"], 6: ["field_count"], 7: ["bad_label"], 8: ["bad_label"],
                   9: ["bad_id"], 12: ["bad_label"], 13: ["bad_label"]}


def test_ingest_keeps_or_quarantines_every_line(spark, sf_mid):
    lines = spark.read.parquet(os.path.join(sf_mid, "tweet_csv_lines.parquet"))
    typed, quarantined = parse_csv_records(lines)
    blank = lines.where(F.regexp_replace("line", "^\ufeff|\r$", "") == "").count()
    assert typed.count() + quarantined.count() + blank == lines.count()


def test_publish_routes_each_row(spark, sf_small):
    out = batch.publish_feed_records(spark, sf_small)
    members, posts, dms = (load(sf_small, n) for n in ("members", "posts", "direct_messages"))
    want = Counter()
    for m in members:
        if m["name"] is not None:
            want[(m["member_id"], "user", m["name"])] += 1
    for p in posts:
        if p["text"] is not None:
            want[(p["post_id"], "post", p["text"])] += 1
    for d in dms:
        if d["text"] is not None:
            want[(d["dm_id"], "message", d["text"])] += 1
    got = Counter((r.id, r.topic, decode(r.data)) for r in out.collect())
    assert got == want


def test_publish_empty_input_is_a_no_op(spark, scratch):
    empty = spark.createDataFrame([], "id long, topic string, data binary, attributes map<string,string>")
    publish.publish(empty, os.path.join(scratch, "bus"))
    report = publish.publish_batched(empty, FolderTransport(os.path.join(scratch, "requests")))
    assert report.count() == 0
    assert not glob.glob(os.path.join(scratch, "requests", "*", "*.json"))


def test_batched_requests_are_bounded_and_single_topic(spark, sf_small, scratch):
    members, posts, dms = (spark.read.parquet(os.path.join(sf_small, f"{n}.parquet"))
                           for n in ("members", "posts", "direct_messages"))
    envelopes = publish.feed_envelopes(members, posts, dms).repartition(3)
    folder = os.path.join(scratch, "requests")
    report = {r.topic: r for r in publish.publish_batched(envelopes, FolderTransport(folder), max_messages=7).collect()}
    sent = Counter()
    requests = Counter()
    for path in glob.glob(os.path.join(folder, "*", "*.json")):
        with open(path) as f:
            req = json.load(f)
        assert 1 <= len(req["messages"]) <= 7
        requests[req["topic"]] += 1
        for m in req["messages"]:
            sent[req["topic"]] += len(base64.b64decode(m["data"]))
    expected = {r.topic: r.n for r in envelopes.groupBy("topic").agg(F.count(F.lit(1)).alias("n")).collect()}
    for topic, n in expected.items():
        r = report[topic]
        assert r.messages == n and r.requests == requests[topic] and r.payload_bytes == sent[topic]
        assert -(-n // 7) <= r.requests <= n


def test_ingest_job_writes_typed_corpus_and_quarantine(spark, sf_small):
    lines = spark.read.parquet(os.path.join(sf_small, "tweet_csv_lines.parquet"))
    typed, quarantined = parse_csv_records(lines)
    got = batch.ingest_labeled_csv(spark, sf_small)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in typed.collect())
    valid = batch.validate_bus_envelopes(spark, sf_small)
    assert valid.columns == ["message_id", "topic", "received_at", "reasons"]


def test_repeating_a_publish_adds_nothing(spark, sf_small, scratch):
    bus = os.path.join(scratch, "bus")
    published = batch.publish_feed_records(spark, sf_small, bus=bus, publish_id="monday")

    def rows():
        return Counter((r.id, r.topic, bytes(r.data)) for r in spark.read.parquet(bus).collect())

    want = Counter((r.id, r.topic, bytes(r.data)) for r in published.collect())
    batch.publish_feed_records(spark, sf_small, bus=bus, publish_id="monday")
    assert rows() == want
    # As if the job had been lost halfway: a part of the files, and no note that the publish finished.
    os.rename(f"{bus}/_published/monday", f"{scratch}/note")
    lost = glob.glob(f"{bus}/topic=post/publish_id=monday/*.parquet")
    os.rename(lost[0], f"{scratch}/lost.parquet")
    assert rows() != want
    batch.publish_feed_records(spark, sf_small, bus=bus, publish_id="monday")
    assert rows() == want
    batch.publish_feed_records(spark, sf_small, bus=bus, publish_id="tuesday")
    assert rows() == want + want


def test_retried_tasks_deliver_once(scratch):
    transport = FolderTransport(f"{scratch}/requests")
    writer = RequestWriter(transport, 2, 1000, f"{scratch}/report/sent.json")
    rows = pa.table({"topic": ["post", "user", "post", "post"], "data": [b"a", b"b", b"c", b"d"],
                     "attributes": pa.array([[("user", "x")], None, [], None], pa.map_(pa.string(), pa.string()))})
    writer.write(iter(rows.to_batches()))  # this attempt is lost after it has sent everything
    kept = writer.write(iter(rows.to_batches()))
    writer.commit([kept, None])
    assert not glob.glob(f"{scratch}/requests/topic=*/*.json")
    with open(f"{scratch}/report/sent.json") as lines:
        sent = [json.loads(line) for line in lines]
    assert {(r["topic"], r["messages"], r["payload_bytes"], r["requests"]) for r in sent} == {("post", 3, 3, 2), ("user", 1, 1, 1)}
    for _ in range(2):  # delivering again changes nothing
        transport.deliver(sent[0]["attempt"])
        requests = [json.load(open(f)) for f in glob.glob(f"{scratch}/requests/topic=*/*.json")]
        assert Counter(m["data"] for r in requests for m in r["messages"]) == Counter(base64.b64encode(d).decode() for d in (b"a", b"b", b"c", b"d"))
