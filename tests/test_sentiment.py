"""The Naive Bayes model: small hand-checked cases, persistence, and the parameter report."""

import math
import os

import pytest
from pyspark.sql import functions as F

from feedlens.operators.sentiment import SentimentModel
from feedlens.plans import batch


@pytest.fixture(scope="module")
def tiny(spark):
    # Made-up five-tweet corpus with labels 0 and 4, plus rows training must skip.
    rows = [(1, 0, "bad day"), (2, 0, "bad bad movie"), (3, 4, "good day"), (4, 4, "good movie"),
            (5, 4, "love it"), (6, None, "good"), (7, -1, "bad"), (8, 4, None)]
    return spark.createDataFrame(rows, "tweet_id long, label int, text string")


CASES = [
    ("good", [-13.3240, -11.9377], [0.2000, 0.8000], 1.0, 4),
    ("bad", [-11.9377, -13.0363], [0.7500, 0.2500], 0.0, 0),
    ("bad day", [-23.7212, -24.8198], [0.7500, 0.2500], 0.0, 0),
    ("unseen", [-13.3240, -13.0363], [0.4286, 0.5714], 1.0, 4),
]


def scores(model, spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return model.predict(df).orderBy("i").collect()


def test_small_model_scores(spark, tiny):
    model = SentimentModel.fit(tiny)
    assert model.labels == [0, 4]
    for row, (text, raw, prob, pred, label) in zip(scores(model, spark, [c[0] for c in CASES]), CASES):
        assert [round(v, 4) for v in row.raw_prediction] == raw, text
        assert [round(v, 4) for v in row.probability] == prob, text
        assert (row.prediction, row.predicted_label) == (pred, label), text


def test_null_and_blank_text(spark, tiny):
    model = SentimentModel.fit(tiny)
    null_row, blank_row = scores(model, spark, [None, "   "])
    assert null_row.raw_prediction is None and null_row.predicted_label is None
    priors = [math.log(3 / 7), math.log(4 / 7)]
    assert [round(v, 9) for v in blank_row.raw_prediction] == [round(v, 9) for v in priors]


def test_save_load_round_trip(spark, tiny, scratch):
    model = SentimentModel.fit(tiny, clean=True, stop_words=["it"])
    path = os.path.join(scratch, "model")
    model.save(spark, path)
    model.save(spark, path)  # saving again replaces the earlier model
    loaded = SentimentModel.load(spark, path)
    assert (loaded.labels, loaded.clean, loaded.stop_words) == ([0, 4], True, ["it"])
    texts = ["good day", "bad movie", "love it", ""]
    assert [r.raw_prediction for r in scores(loaded, spark, texts)] == [r.raw_prediction for r in scores(model, spark, texts)]


def test_interrupted_save_leaves_the_earlier_model(spark, tiny, scratch):
    SentimentModel.fit(tiny).save(spark, scratch)
    other = SentimentModel.fit(tiny.withColumn("label", tiny.label + 1))
    other.settings = lambda: 1 / 0  # fails once the new pipeline is written
    with pytest.raises(ZeroDivisionError):
        other.save(spark, scratch)
    assert SentimentModel.load(spark, scratch).labels == [0, 4]


def test_report_matches_formulas(spark, tiny):
    report = {(r.label, r.bucket): r for r in SentimentModel.fit(tiny).report().collect()}
    docs = {0: 2, 4: 3}
    tokens = {0: 5, 4: 6}
    for r in report.values():
        assert r.docs == docs[r.label] and r.tokens == tokens[r.label]
        assert math.isclose(r.log_prior, math.log((docs[r.label] + 1) / 7))
        assert math.isclose(r.log_likelihood, math.log((r.token_count + 1) / (tokens[r.label] + 262144)))
    buckets = {b for _, b in report}
    assert len(report) == 2 * len(buckets)
    assert sum(r.token_count for r in report.values() if r.label == 0) == 5


def test_report_agrees_with_model_scores(spark, sf_small):
    corpus = spark.read.parquet(os.path.join(sf_small, "labeled_tweets.parquet"))
    model = SentimentModel.fit(corpus)
    report = model.report().collect()
    prior = {r.label: r.log_prior for r in report}
    theta = {(r.label, r.bucket): r.log_likelihood for r in report}
    unseen = {r.label: math.log(1 / (r.tokens + 262144)) for r in report}
    text = "good day for a good movie"
    row = scores(model, spark, [text])[0]
    from feedlens.functions.hashing import with_term_features, sparse_entries
    feats = with_term_features(spark.createDataFrame([(text.split(" "),)], "t array<string>"), "t")
    entries = feats.select(F.inline(sparse_entries("features"))).collect()
    for k, label in enumerate(model.labels):
        raw = prior[label] + sum(e.tf * theta.get((label, e.bucket), unseen[label]) for e in entries)
        assert math.isclose(row.raw_prediction[k], raw, rel_tol=1e-9)


def test_holdout_counts_every_held_out_row(spark, sf_mid):
    corpus = spark.read.parquet(os.path.join(sf_mid, "labeled_tweets.parquet"))
    held = corpus.where(F.col("text").isNotNull() & (F.col("label") >= 0) & (F.col("tweet_id") % 5 == 0)).count()
    assert batch.evaluate_holdout(spark, sf_mid).agg(F.sum("rows")).first()[0] == held


def test_stream_and_batch_scores_agree(spark, sf_small):
    from feedlens.plans import streams

    streamed = {r.message_id: (r.predicted_label, r.probability) for r in streams.stream_score_posts(spark, sf_small).collect()}
    model = batch.saved_model(spark, sf_small)
    posts = spark.read.parquet(os.path.join(sf_small, "bus_messages.parquet")).where(F.col("topic") == "post")
    from feedlens.functions.text import decode_utf8
    direct = model.predict(posts.select("message_id", decode_utf8("data").alias("text"))).collect()
    assert {r.message_id: (r.predicted_label, r.probability) for r in direct} == streamed


def test_term_sentiment_counts_texts_whole(spark, sf_small):
    plan = batch.search_term_sentiment(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    # Only the topics of saved terms become rows of their own, never the words of a text.
    assert plan.count("Generate explode(") == plan.count("Generate explode(topics")
