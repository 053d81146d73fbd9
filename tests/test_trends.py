"""Hashtag trends and the mention graph against brute-force Python."""

import os
import re
from collections import Counter, defaultdict
from datetime import timezone

import pytest

from feedlens.plans import batch
from tests.brute import decode, get, load


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def first_deliveries(tables):
    first = {}
    for r in load(tables, "bus_messages"):
        if r["topic"] not in ("post", "message"):
            continue
        key = (r["topic"], r["message_id"])
        if key not in first or r["received_at"] < first[key]["received_at"]:
            first[key] = r
    return first


def test_trending_hashtags(spark, tables):
    uses = defaultdict(Counter)
    for (topic, _), r in first_deliveries(tables).items():
        text = decode(r["data"])
        if text is None:
            continue
        day = r["publish_time"].astimezone(timezone.utc).date()
        uses[(topic, day)].update(re.findall(r"#[A-Za-z0-9_]+", text.lower()))
    want = {}
    for key, c in uses.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
        for i, (tag, n) in enumerate(ranked, 1):
            want[(key[0], key[1], i)] = (tag, n)
    got = {(r.topic, r.day, r.rank): (r.tag, r.uses) for r in batch.trending_hashtags(spark, tables).collect()}
    assert got == want


def test_mention_graph(spark, tables):
    edges = defaultdict(list)
    for (topic, _), r in first_deliveries(tables).items():
        text = decode(r["data"])
        if text is None:
            continue
        author = get(r, "user") if topic == "post" else get(r, "fromUser")
        for name in set(re.findall(r"@([A-Za-z0-9_]+)", text)):
            edges[(author, name)].append(r["publish_time"].astimezone(timezone.utc).replace(tzinfo=None))
    want = {k: (len(v), min(v), max(v)) for k, v in edges.items()}
    got = {(r.author, r.mentioned): (r.messages, r.first_time, r.last_time)
           for r in batch.mention_graph(spark, tables).collect()}
    assert got == want
