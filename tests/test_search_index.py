"""Searches of the index equal searches of the feed, and open only parts that can match."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from feedlens.operators.search import count_occurrences, search_daily_trend
from feedlens.operators.search_index import PARTS, SearchIndex, part_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(request, spark, data_root, tmp_path_factory):
    bus = spark.read.parquet(os.path.join(data_root, request.param, "bus_messages.parquet")).persist()
    return bus, SearchIndex.build(bus, str(tmp_path_factory.mktemp("index") / "index"))


@pytest.mark.parametrize("word", ["the", "The", "t", "é", "ing", "movie", "ood d", " ", "\n", "💬", "nowhere-to-be-found", "https://", "."])
def test_counts_equal_the_feed(feed, word):
    bus, index = feed
    want = {r.topic: r.occurrences for r in count_occurrences(bus, word).collect() if r.occurrences and r.topic != "all"}
    assert {r.topic: r.occurrences for r in index.count(word, "topic").collect()} == want


def test_daily_counts_equal_the_feed(feed):
    bus, index = feed
    want = {(r.topic, r.day): r.occurrences for r in search_daily_trend(bus, "day").collect() if r.occurrences}
    assert {(r.topic, r.day): r.occurrences for r in index.count("day", "topic", "day").collect()} == want


def test_search_reads_matching_parts_only(spark, sf_small, scratch):
    bus = spark.read.parquet(os.path.join(sf_small, "bus_messages.parquet"))
    index = SearchIndex.build(bus, f"{scratch}/index")
    word = index.tokens().where(F.length("token") > 6).orderBy("occurrences", "token").first().token
    want = index.count(word, "topic").collect()
    needed = {f"tokens/part={r[0]}" for r in index.matches(word).select(part_of(F.col("token"))).collect()}
    needed.add(f"groups/part={spark.range(1).select(part_of(F.lit(word[:3]))).first()[0]}")
    spoilt = [p for p in glob.glob(f"{scratch}/index/*/*/*.parquet") if not any(f"/{part}/" in p for part in needed)]
    assert len(needed) < 5 and len(spoilt) > PARTS
    for part in spoilt:
        with open(part, "r+b") as f:
            f.write(b"made unreadable for this test")
            f.seek(-20, os.SEEK_END)
            f.write(b"made unreadable too.")
    assert want and index.count(word, "topic").collect() == want


def test_empty_feed(spark, sf_small, scratch):
    none = spark.read.parquet(os.path.join(sf_small, "bus_messages.parquet")).where("false")
    index = SearchIndex.build(none, f"{scratch}/index")
    assert not index.tokens().collect() and not index.count("the", "topic").collect()
    with pytest.raises(ValueError):
        index.count("", "topic")
