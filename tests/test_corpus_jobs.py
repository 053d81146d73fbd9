"""Corpus jobs: join and inline stop-word removal agree; term-count laws; brute-force counts."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedlens.operators import corpus as corpus_ops
from feedlens.plans import batch
from tests.brute import load


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def java_tokens(text):
    s = text.lower()
    if s == "":
        return [""]
    s = re.sub(r"[ \t\n\x0b\f\r]+\Z", "", s)
    return [] if s == "" else re.split(r"[ \t\n\x0b\f\r]", s)


def as_counter(df):
    return Counter((r[0], tuple(r[1]) if r[1] is not None else None) for r in df.collect())


def test_join_and_inline_stop_words_agree(spark, tables):
    corpus = spark.read.parquet(os.path.join(tables, "labeled_tweets.parquet"))
    table = spark.read.parquet(os.path.join(tables, "stop_words.parquet")).where(F.col("word").isNotNull())
    words = [r.word for r in table.collect()]
    inline = corpus_ops.clean_corpus(corpus, words).select("tweet_id", "tokens")
    joined = corpus_ops.clean_corpus(corpus, table).select("tweet_id", "tokens")
    assert as_counter(joined) == as_counter(inline)
    assert as_counter(corpus_ops.remove_stopwords(corpus, table)) == as_counter(corpus_ops.remove_stopwords(corpus, words))


def test_term_counts_add_up_to_token_counts(spark, tables):
    tokens = {}
    for r in load(tables, "labeled_tweets"):
        if r["text"] is not None:
            tokens.setdefault(r["tweet_id"], []).append(len(java_tokens(r["text"])))
    for job in (batch.hashing_tf, batch.hashing_tf_legacy):
        sums = Counter()
        for r in job(spark, tables).collect():
            sums[r.tweet_id] += r.tf
        for tweet_id, lengths in tokens.items():
            assert sums[tweet_id] == sum(lengths), (job.__name__, tweet_id)


def test_token_frequencies(spark, tables):
    occ, rows = Counter(), Counter()
    for r in load(tables, "labeled_tweets"):
        if r["text"] is None:
            continue
        toks = [t for t in java_tokens(r["text"]) if t]
        occ.update(toks)
        rows.update(set(toks))
    got = {r.token: (r.occurrences, r.tweets) for r in batch.corpus_token_frequencies(spark, tables).collect()}
    assert got == {t: (occ[t], rows[t]) for t in occ}


def test_conflicting_labels(spark, tables):
    labels, counts = defaultdict(set), Counter()
    for r in load(tables, "labeled_tweets"):
        counts[r["tweet_id"]] += 1
        if r["label"] is not None:
            labels[r["tweet_id"]].add(r["label"])
    want = {t: (sorted(ls), counts[t]) for t, ls in labels.items() if len(ls) >= 2}
    got = {r.tweet_id: (r.labels, r.rows) for r in batch.conflicting_training_labels(spark, tables).collect()}
    assert got == want


def test_sentiment_summaries_count_each_message_once(spark, tables):
    bus = load(tables, "bus_messages")
    keys = {(r["topic"], r["message_id"]) for r in bus if r["topic"] in ("post", "message") and r["data"] is not None}
    assert batch.sentiment_by_topic_day(spark, tables).agg(F.sum("messages")).first()[0] == len(keys)
    posts = {k for k in keys if k[0] == "post"}
    assert batch.sentiment_by_author(spark, tables).agg(F.sum("posts")).first()[0] == len(posts)


def test_older_hash_counts_each_bucket_once(spark, sf_small):
    from feedlens.functions.hashing import legacy_bucket
    from feedlens.functions.text import whitespace_tokens

    corpus = spark.read.parquet(f"{sf_small}/labeled_tweets.parquet").where("text IS NOT NULL")
    tokens = corpus.withColumn("row", F.monotonically_increasing_id()).select(
        "tweet_id", "row", F.explode(whitespace_tokens("text")).alias("t"))
    want = Counter((r.tweet_id, r.bucket, float(r["count"])) for r in tokens.groupBy(
        "row", "tweet_id", legacy_bucket("t").alias("bucket")).count().collect())
    assert Counter(tuple(r) for r in batch.hashing_tf_legacy(spark, sf_small).collect()) == want
