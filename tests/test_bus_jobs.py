"""Bus, search and envelope jobs against brute-force Python over small and odd tables."""

import base64
import json
import os
from collections import Counter, defaultdict

import pytest

from feedlens.plans import batch
from tests.brute import attrs, decode, get, java_split, load, occurrences, parse_int


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def bus(tables):
    return load(tables, "bus_messages")


def feed(bus):
    return [r for r in bus if r["topic"] in ("post", "message")]


def test_decode_bus_payload(spark, tables, bus):
    got = Counter(tuple(r) for r in batch.decode_bus_payload(spark, tables).collect())
    want = Counter((r["message_id"], r["topic"], decode(r["data"])) for r in bus)
    assert got == want


def test_decode_typed_envelopes(spark, tables, bus):
    users = Counter((r.message_id, r.name, r.age) for r in batch.decode_user_envelopes(spark, tables).collect())
    assert users == Counter((r["message_id"], decode(r["data"]), parse_int(get(r, "age")))
                            for r in bus if r["topic"] == "user")
    posts = Counter((r.message_id, r.text, r.from_user) for r in batch.decode_post_envelopes(spark, tables).collect())
    assert posts == Counter((r["message_id"], decode(r["data"]), get(r, "user")) for r in bus if r["topic"] == "post")
    msgs = Counter((r.message_id, r.from_user, r.to_user, r.text)
                   for r in batch.decode_message_envelopes(spark, tables).collect())
    assert msgs == Counter((r["message_id"], get(r, "fromUser"), get(r, "toUser"), decode(r["data"]))
                           for r in bus if r["topic"] == "message")


def test_search_word_count_and_matching_tokens(spark, tables, bus):
    for word in ["the", "THE", "a.c", "é", "%"]:
        got = {r.topic: r.occurrences for r in batch.search_word_count(spark, tables, word).collect()}
        want = {t: sum(occurrences(decode(r["data"]), word) for r in bus if r["topic"] == t) for t in ("post", "message")}
        want["all"] = want["post"] + want["message"]
        assert got == want, word
        assert batch.matching_tokens(spark, tables, word).count() == want["all"]


def test_explode_words(spark, tables, bus):
    got = Counter(tuple(r) for r in batch.explode_words(spark, tables).collect())
    want = Counter()
    for r in feed(bus):
        text = decode(r["data"])
        if text is not None:
            for i, tok in enumerate(java_split(text, " ")):
                want[(r["message_id"], r["topic"], i, tok)] += 1
    assert got == want


def test_search_by_author(spark, tables, bus):
    got = {(r.topic, r.author): (r.messages, r.occurrences) for r in batch.search_by_author(spark, tables).collect()}
    want = defaultdict(lambda: [0, 0])
    for r in feed(bus):
        author = get(r, "user") if r["topic"] == "post" else get(r, "fromUser")
        want[(r["topic"], author)][0] += 1
        want[(r["topic"], author)][1] += occurrences(decode(r["data"]), "the")
    assert got == {k: tuple(v) for k, v in want.items()}


def test_search_all_terms(spark, tables, bus):
    terms = load(tables, "search_terms")
    got = {(r.term_id, r.topic): r.occurrences for r in batch.search_all_terms(spark, tables).collect()}
    want = {}
    for t in terms:
        if not t["word"]:
            continue
        total = 0
        for topic in dict.fromkeys(t["topics"] or []):
            n = sum(occurrences(decode(r["data"]), t["word"]) for r in bus if r["topic"] == topic)
            want[(t["term_id"], topic)] = n
            total += n
        want[(t["term_id"], "all")] = total
    assert got == want


def test_wire_json_round_trip(spark, tables, bus):
    rows = batch.encode_wire_json(spark, tables).collect()
    by_id = Counter()
    for r in rows:
        wire = json.loads(r.wire)
        if r.data_base64 is None:
            assert "data" not in wire
        else:
            assert "\n" not in r.data_base64 and wire["data"] == r.data_base64
        by_id[(r.message_id, r.topic, None if r.data_base64 is None else base64.b64decode(r.data_base64),
               json.dumps(wire.get("attributes"), sort_keys=True))] += 1
    want = Counter((r["message_id"], r["topic"], None if r["data"] is None else bytes(r["data"]),
                    json.dumps(attrs(r), sort_keys=True)) for r in bus)
    assert by_id == want


def test_validate_bus_envelopes(spark, tables, bus):
    required = {"post": ["user"], "message": ["fromUser", "toUser"], "user": ["age"]}
    want = Counter()
    for r in bus:
        a = attrs(r)
        reasons = []
        if r["topic"] not in required:
            reasons.append("unknown_topic")
        if r["data"] is None:
            reasons.append("null_data")
        else:
            try:
                bytes(r["data"]).decode("utf-8")
            except UnicodeDecodeError:
                reasons.append("invalid_utf8")
        if a is None:
            reasons.append("null_attributes")
        elif r["topic"] in required and any(k not in a for k in required[r["topic"]]):
            reasons.append("missing_attribute")
        if r["topic"] == "user" and a is not None and a.get("age") is not None and parse_int(a["age"]) is None:
            reasons.append("bad_age")
        if reasons:
            want[(r["message_id"], r["topic"], tuple(reasons))] += 1
    got = Counter((r.message_id, r.topic, tuple(r.reasons)) for r in batch.validate_bus_envelopes(spark, tables).collect())
    assert got == want


def test_author_post_activity(spark, tables, bus):
    from datetime import timezone

    chars = {}
    for r in bus:
        if r["topic"] == "post":
            key = (get(r, "user"), r["publish_time"].astimezone(timezone.utc).date(), r["message_id"])
            text = decode(r["data"])
            chars[key] = max(chars.get(key, 0), len(text) if text is not None else 0)
    want = defaultdict(lambda: [0, 0])
    for (author, day, _), n in chars.items():
        want[(author, day)][0] += 1
        want[(author, day)][1] += n
    got = {(r.author, r.day): (r.posts, r.chars) for r in batch.author_post_activity(spark, tables).collect()}
    assert got == {k: tuple(v) for k, v in want.items()}


def test_approximate_jobs_hold_their_bounds(spark, tables, bus):
    from datetime import timezone

    exact = defaultdict(set)
    for r in feed(bus):
        author = get(r, "user") if r["topic"] == "post" else get(r, "fromUser")
        day = r["publish_time"].astimezone(timezone.utc).date()
        exact[(r["topic"], day)]
        if author is not None:
            exact[(r["topic"], day)].add(author)
    got = {(r.topic, r.day): r.authors for r in batch.approx_distinct_authors(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, names in exact.items():
        assert abs(got[k] - len(names)) <= 0.05 * len(names) + 1

    lengths = defaultdict(list)
    for r in feed(bus):
        if r["data"] is not None:
            lengths[r["topic"]].append(len(decode(r["data"])))
    for r in batch.approx_text_length_quantiles(spark, tables).collect():
        values = sorted(lengths[r.topic])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n

    counts = defaultdict(Counter)
    for r in feed(bus):
        text = decode(r["data"])
        if text is not None:
            counts[r["topic"]].update(t for t in text.lower().split(" ") if t)
    got = {(r.topic, r.token): r.occurrences for r in batch.approx_heavy_tokens(spark, tables).collect()}
    for topic, c in counts.items():
        n = sum(c.values())
        for token, k in c.items():
            if k >= 0.001 * n:
                assert abs(got[(topic, token)] - k) <= 0.0001 * n
    for (topic, token), k in got.items():
        assert counts[topic][token] >= 0.0009 * sum(counts[topic].values())


def test_dedupe_keeps_earliest_delivery(spark, tables, bus):
    first = {}
    for r in bus:
        key = (r["topic"], r["message_id"])
        if key not in first or r["received_at"] < first[key]["received_at"]:
            first[key] = r
    got = batch.dedupe_deliveries(spark, tables).collect()
    assert len(got) == len(first)
    for r in got:
        assert r.received_at.replace(tzinfo=None) == first[(r.topic, r.message_id)]["received_at"].replace(tzinfo=None)


def test_daily_trend_fills_every_day(spark, tables, bus):
    from datetime import timedelta, timezone

    counts = Counter()
    days = set()
    for r in feed(bus):
        day = r["publish_time"].astimezone(timezone.utc).date()
        days.add(day)
        counts[(r["topic"], day)] += occurrences(decode(r["data"]), "the")
    first, last = min(days), max(days)
    want = {}
    d = first
    while d <= last:
        for topic in ("post", "message"):
            want[(topic, d)] = counts[(topic, d)]
        d += timedelta(days=1)
    got = {(r.topic, r.day): r.occurrences for r in batch.search_daily_trend(spark, tables).collect()}
    assert got == want


def test_late_delivery_report(spark, tables, bus):
    from datetime import timezone

    want = {}
    for r in bus:
        key = (r["topic"], r["publish_time"].astimezone(timezone.utc).date())
        delay = (r["received_at"] - r["publish_time"]).total_seconds()
        n, late, worst = want.get(key, (0, 0, None))
        want[key] = (n + 1, late + (delay > 60), delay if worst is None else max(worst, delay))
    got = {(r.topic, r.day): (r.deliveries, r.late, r.max_delay_seconds)
           for r in batch.late_delivery_report(spark, tables).collect()}
    assert set(got) == set(want)
    for k, (n, late, worst) in want.items():
        assert got[k][:2] == (n, late) and abs(got[k][2] - worst) < 1e-6
