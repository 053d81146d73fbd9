"""Inputs beyond the usual: long stop-word lists, folder tables, changed corpora, many quotes and classes."""

import glob
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.operators import publish
from feedlens.operators.sentiment import count_terms
from feedlens.plans import batch, streams
from feedlens.sources.csv_lines import parse_csv_records
from feedlens.sources.transport import FolderTransport


def copy_tables(spark, source, target, **changed):
    """The small tables as folders of several files, as Spark writes them, with some replaced."""
    for name in ("labeled_tweets", "stop_words", "posts", "bus_messages", "score_requests"):
        df = changed.get(name, spark.read.parquet(f"{source}/{name}.parquet"))
        df.repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


def test_long_stop_word_lists_give_the_same_tokens(spark, sf_small, scratch):
    words = spark.read.parquet(f"{sf_small}/stop_words.parquet")
    filler = spark.range(100_001).select(F.concat(F.lit("zz-"), F.col("id")).alias("word"))
    usual = copy_tables(spark, sf_small, f"{scratch}/usual")
    long = copy_tables(spark, sf_small, f"{scratch}/long", stop_words=words.select("word").union(filler))
    rows = lambda df: Counter(map(repr, df.collect()))
    for job in (batch.remove_stopwords, batch.clean_tweet_corpus, batch.clean_word_safe, batch.clean_feed_posts):
        assert rows(job(spark, long)) == rows(job(spark, usual)), job.__name__


def test_streams_read_folder_tables(spark, sf_small, scratch):
    folder = copy_tables(spark, sf_small, scratch)
    spark.read.parquet(f"{sf_small}/bus_messages.parquet").write.parquet(f"{scratch}/bus_messages_old.parquet")
    rows = lambda df: Counter(map(repr, df.collect()))
    expected = rows(streams.stream_topic_minute_counts(spark, sf_small))
    assert expected and rows(streams.stream_topic_minute_counts(spark, folder)) == expected


def test_model_follows_its_corpus(spark, sf_small, scratch):
    tweets = spark.read.parquet(f"{sf_small}/labeled_tweets.parquet")
    first, other = copy_tables(spark, sf_small, f"{scratch}/a_b"), copy_tables(
        spark, sf_small, f"{scratch}/a/b", labeled_tweets=tweets.withColumn("label", F.lit(4)))
    labels = lambda path: {r[0] for r in batch.score_with_saved_model(spark, path).select("predicted_label").distinct().collect()}
    assert 0 in labels(first) and labels(other) <= {4, None}
    tweets.withColumn("label", F.lit(4)).write.mode("overwrite").parquet(f"{first}/labeled_tweets.parquet")
    assert labels(first) <= {4, None}


def test_numbers_and_quotes_in_csv_records(spark):
    quotes = '""' * 50_000
    lines = [(1, f'"4","1","d","q","u","{quotes}"'), (2, '"4\n","2","d","q","u","x"'), (3, '"4","3\n","d","q","u","x"')]
    typed, quarantined = parse_csv_records(spark.createDataFrame(lines, "line_no long, line string"))
    assert [(r.line_no, r.text) for r in typed.collect()] == [(1, '"' * 50_000)]
    assert {r.line_no for r in quarantined.collect()} == {2, 3}


def test_any_number_of_classes(spark):
    corpus = spark.range(500).select(F.col("id").cast("int").alias("label"), F.lit("a b").alias("text"))
    counts = count_terms(corpus).where("bucket IS NULL").collect()
    assert sorted((r.label, r.n) for r in counts) == [(label, 1) for label in range(500)]


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_requests_go_to_the_addressed_folder_once(spark, scratch, prefix):
    envelopes = spark.createDataFrame([(b"a", "post"), (b"b", "user"), (b"c", "post")], "data binary, topic string").withColumn(
        "attributes", F.lit(None).cast("map<string,string>"))
    report = publish.publish_batched(envelopes, FolderTransport(f"{prefix}{scratch}/requests"))
    assert report.count() == 2 and sum(r.messages for r in report.collect()) == 3
    sent = [json.load(open(f)) for f in glob.glob(f"{scratch}/requests/*/*.json")]
    assert sum(len(r["messages"]) for r in sent) == 3


def test_publishing_twice_returns_each_runs_rows(spark, sf_small, scratch):
    bus = os.path.join(scratch, "bus")
    first, second = (batch.publish_feed_records(spark, sf_small, bus=bus).count() for _ in range(2))
    assert first == second and spark.read.parquet(bus).count() == 2 * first
