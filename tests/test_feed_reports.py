"""Reports on the feed, compared with plain-Python versions over the same rows."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedlens.functions.text import decode_utf8
from feedlens.operators.audience import rank_users
from feedlens.operators.percentiles import exact_percentiles
from feedlens.operators.search import search_all_terms
from feedlens.operators.sentiment import compare_preparations
from feedlens.operators.themes import find_themes
from feedlens.plans import batch, streams
from tests.brute import decode, get, load, occurrences, parse_int
from tests.test_sql_checks import SQL_DIR, duck_rows, normal


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def bus(tables):
    return load(tables, "bus_messages")


def test_term_trend_counts_every_day(spark, tables, bus):
    days = [r["publish_time"].date() for r in bus]
    want = {}
    for t in load(tables, "search_terms"):
        for topic in {x for x in t["topics"] or [] if x is not None} if t["word"] else ():
            for n in range((max(days) - min(days)).days + 1):
                want[t["term_id"], t["word"], topic, min(days) + dt.timedelta(n)] = 0
            for r in bus:
                if r["topic"] == topic:
                    want[t["term_id"], t["word"], topic, r["publish_time"].date()] += occurrences(decode(r["data"]), t["word"])
    got = batch.search_term_trend(spark, tables).collect()
    assert len(got) == len(want) and {tuple(r[:4]): r[4] for r in got} == want


def test_word_index_rows(spark, tables, bus):
    index = batch.build_search_index(spark, tables)
    got = {(r.topic, r.day, r.token): (r.occurrences, r.messages) for r in index.collect()}
    places, messages = Counter(), defaultdict(set)
    for r in bus:
        for token in (decode(r["data"]) or "").lower().split(" ") if r["topic"] in ("post", "message") else ():
            if token:
                key = r["topic"], r["publish_time"].date(), token
                places[key] += 1
                messages[key].add(r["message_id"])
    assert got == {k: (n, len(messages[k])) for k, n in places.items()}


def test_many_terms_and_long_tokens(spark):
    long = "ab\U0001f600" * 20_000
    rows = [("post", f"{long} x1 x12"), ("post", None), ("other", "x1")]
    bus = spark.createDataFrame([(t, d and bytearray(d.encode())) for t, d in rows], "topic string, data binary")
    terms = [(i, f"X{i}", ["post"]) for i in range(300)] + [(300, "\U0001f600a", ["post", "none"]), (301, "b", [])]
    got = {(r.term_id, r.topic): r.occurrences for r in search_all_terms(
        bus, spark.createDataFrame(terms, "term_id long, word string, topics array<string>")).collect()}
    assert {k: n for k, n in got.items() if n} == {
        (1, "post"): 2, (1, "all"): 2, (12, "post"): 1, (12, "all"): 1, (300, "post"): 1, (300, "all"): 1}
    assert got[300, "none"] == got[301, "all"] == 0 and len(got) == 300 * 2 + 3 + 1


def test_term_sentiment_counts_messages_once(spark, tables):
    published = batch.dedupe_deliveries(spark, tables).where("data IS NOT NULL").withColumn("text", decode_utf8("data"))
    scored = batch.saved_model(spark, tables).predict(published).collect()
    want = Counter()
    for t in load(tables, "search_terms"):
        for topic in {"post", "message"}.intersection(t["topics"] or []) if t["word"] else ():
            want.update((t["term_id"], topic, r.predicted_label) for r in scored
                        if r.topic == topic and occurrences(r.text, t["word"]))
    got = batch.search_term_sentiment(spark, tables).collect()
    assert {tuple(r[:3]): r.messages for r in got} == want


def test_delivery_audit(spark, tables, bus):
    deliveries, acks = defaultdict(set), defaultdict(list)
    for r in bus:
        deliveries[r["topic"], r["message_id"]].add(r["received_at"])
    for a in load(tables, "subscription_acks"):
        acks[a["subscription"], a["message_id"]].append(a["acked_at"])
    want = {}
    for s in load(tables, "subscriptions"):
        counts = [0] * 5
        for (topic, message), times in deliveries.items():
            if topic == s["topic"]:
                acked = acks.get((s["subscription"], message))
                counts[0] += 1
                counts[1] += bool(acked)
                counts[2] += not acked and len(times) > 1
                counts[3] += not acked and len(times) == 1
                counts[4] += bool(acked) and len(times) > 1 and max(times) > min(acked)
        want[s["subscription"], s["topic"]] = counts
    assert {tuple(r[:2]): list(r[2:]) for r in batch.subscription_delivery_audit(spark, tables).collect()} == want


def test_ack_delays(spark, tables):
    sql = (SQL_DIR / "subscription_ack_delay.sql").read_text()
    got = {tuple(map(normal, r)) for r in batch.subscription_ack_delay(spark, tables).collect()}
    assert got == set(duck_rows(tables, sql)[1]) and got


def test_percentiles_of_far_and_equal_values(spark):
    groups = {"a": [-5, 0, 3, 1 << 40, (1 << 40) + 1], "b": [7] * 100 + [-(1 << 50)], "c": list(range(0, 1 << 24, 99_991)), "d": [4]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v long")
    got = {r.g: tuple(r[1:]) for r in exact_percentiles(rows, ["g"], "v", [1, 50, 99, 100]).collect()}
    assert got == {g: tuple(sorted(values)[-(-len(values) * p // 100) - 1] for p in (1, 50, 99, 100)) for g, values in groups.items()}


def test_themes_part_posts_by_their_words(spark, scratch):
    # Made-up posts: three subjects without a common word, and posts without words.
    subjects = ["goal match team", "rain wind cloud", "bread soup cake"]
    rows = [(i, subjects[i % 3].split()[: 2 + i % 2]) for i in range(60)] + [(60, []), (61, None), (0, ["goal", "match"])]
    found = find_themes(spark.createDataFrame(rows, "post_id long, tokens array<string>"), scratch, themes=3).collect()
    assert sum(r.posts for r in found) == 61 and [r.theme for r in found] == [1, 2, 3]
    assert {frozenset(r.words) for r in found} == {frozenset(s.split()) for s in subjects}
    themes = {r.post_id: r.theme for r in spark.read.parquet(f"{scratch}/posts").collect()}
    assert len(themes) == 60 and all(themes[i] == themes[i % 3] for i in themes)
    assert find_themes(spark.createDataFrame([(1, [])], "post_id long, tokens array<string>"), f"{scratch}/none").count() == 0


def test_age_profile(spark, tables, bus):
    latest, joined = {}, {}
    for r in bus:
        if r["topic"] == "user" and decode(r["data"]):
            age = parse_int(get(r, "age"))
            record = r["publish_time"], r["message_id"], age is not None, age or 0
            latest[decode(r["data"])] = max(latest.get(decode(r["data"]), record), record)
    for m in load(tables, "members"):
        if m["name"] is not None:
            joined[m["name"]] = min(joined.get(m["name"], m["joined_at"]), m["joined_at"])
    want = Counter((age // 10 * 10 if known and 0 <= age < 80 else None,
                    joined[name].date().replace(day=1) if name in joined else None)
                   for name, (_, _, known, age) in latest.items())
    assert {(r.age_band, r.join_month): r.users for r in batch.member_age_profile(spark, tables).collect()} == want


def test_ranks_solve_their_equation(spark, scratch):
    pairs = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("c", "d", 5), ("e", "b", 1), ("a", "a", 9), (None, "a", 4)]
    got = {r.user: r for r in rank_users(spark.createDataFrame(
        pairs, "from_user string, to_user string, messages long"), scratch).collect()}
    rank = dict.fromkeys("abcde", 0.2)
    for _ in range(300):
        idle = rank["d"] / 5
        rank = {v: 0.03 + 0.85 * (idle + sum(rank[u] * n / {"a": 4, "b": 2, "c": 5, "e": 1}[u]
                                             for u, w, n in pairs if w == v and u not in (None, v))) for v in rank}
    assert {u: r.rank for u, r in got.items()} == pytest.approx(rank, rel=0.002)
    assert (got["b"].received, got["b"].senders, got["e"].received, got["e"].senders) == (4, 2, 0, 0)
    assert rank_users(spark.createDataFrame([], "from_user string, to_user string, messages long"), f"{scratch}/none").count() == 0


def test_sentiment_intervals_match_scored_posts(spark, tables, bus):
    out = f"{batch.run_dir(spark, 'test-moods')}"
    report = streams.stream_sentiment_by_interval(spark, tables, out=out).persist()
    times = [int(r["publish_time"].replace(tzinfo=dt.timezone.utc).timestamp()) // 2 for r in bus if r["topic"] == "post"]
    scored = streams.stream_score_posts(spark, tables).where("predicted_label IS NOT NULL")
    want = Counter((r.publish_time.replace(microsecond=0, second=r.publish_time.second // 2 * 2), r.predicted_label)
                   for r in scored.collect())
    assert {(r.interval_start, r.predicted_label): r.posts for r in report.where("posts > 0").collect()} == want
    assert report.select("interval_start").distinct().count() == max(times) - min(times) + 1
    assert report.where("predicted_label IS NULL").count() == max(times) - min(times) + 1 - len({t for t, _ in want})
    assert streams.stream_sentiment_by_interval(spark, tables, out=out).agg(F.sum("posts")).first()[0] == sum(want.values())


def test_cleaning_comparison(spark):
    # Made-up tweets: the word tells the label, except in fold 0.
    rows = [(i, 4 if (i % 2 == 0) != (i % 5 == 0) else 0, "good" if i % 2 == 0 else "bad") for i in range(-20, 20)]
    schema = "tweet_id long, label int, text string"
    got = {(r.preparation, r.label): r for r in compare_preparations(spark.createDataFrame(rows, schema), ["the"]).collect()}
    assert len(got) == 4
    for r in got.values():
        assert (r.rows, r.predicted, r.correct, r.precision, r.recall) == (20, 20, 16, 0.8, 0.8)
    alone = compare_preparations(spark.createDataFrame([(5, 4, "good")], schema), []).collect()
    assert {(r.preparation, r.rows, r.predicted, r.precision, r.recall) for r in alone} == {
        ("raw", 1, 0, None, 0.0), ("clean", 1, 0, None, 0.0)}
    assert compare_preparations(spark.createDataFrame([], schema), []).count() == 0


def test_training_files_keep_values_as_written(spark, scratch):
    os.makedirs(f"{scratch}/corpus")
    with open(f"{scratch}/corpus/a.csv", "w", newline="", encoding="utf-8") as f:
        f.write('"4","1","d","q","u"," A ""b"", the\r\nend\\"\n,"2","","q",,""\n"0","3","d","q","u",\n')
    with open(f"{scratch}/words.txt", "w", encoding="utf-8") as f:
        f.write("the\n\n")
    got = {r.id: tuple(r) for r in batch.load_training_files(spark, f"{scratch}/corpus", f"{scratch}/words.txt").collect()}
    assert got == {
        1: (4, 1, "d", "q", "u", ' A "b", the\r\nend\\', ["a", '"b",', "end\\"]),
        2: (None, 2, "", "q", None, "", []),
        3: (0, 3, "d", "q", "u", None, None),
    }
