"""Models from counts that are added up or left out equal models trained afresh on the same tweets."""

import math
import os
from collections import Counter

import pytest

from feedlens.operators.sentiment import SentimentModel, compare_preparations, find_mislabeled, predict_unseen
from feedlens.plans import batch

SCHEMA = "tweet_id long, label int, text string"
# Made-up tweets; label 2 comes with the second delivery only.
OLD = [(1, 0, "bad day"), (2, 4, "good day"), (3, 4, "good good"), (4, None, "x"), (5, -1, "y"), (6, 0, None), (7, 0, "")]
NEW = [(8, 2, "a day"), (9, 4, "bad"), (9, 4, "bad"), (10, None, "z")]


def parameters(model):
    return {(r.label, r.bucket): tuple(r)[2:] for r in model.report().collect()}


def test_learning_later_equals_training_on_everything(spark, scratch):
    old, new = spark.createDataFrame(OLD, SCHEMA), spark.createDataFrame(NEW, SCHEMA)
    fresh = SentimentModel.fit(old.union(new))
    updated = SentimentModel.fit(old).learn(new.limit(1), "first").learn(spark.createDataFrame(NEW[1:], SCHEMA), "second")
    assert updated.labels == fresh.labels == [0, 2, 4] and parameters(updated) == parameters(fresh)
    updated.save(spark, scratch)
    loaded = SentimentModel.load(spark, scratch)
    assert loaded.learn(new, "second") is loaded and parameters(loaded) == parameters(fresh)
    texts = spark.createDataFrame([("good day",), ("",), ("bad x",)], "text string")
    assert [r.raw_prediction for r in loaded.predict(texts).collect()] == [r.raw_prediction for r in fresh.predict(texts).collect()]
    nothing = SentimentModel.fit(old).learn(spark.createDataFrame([], SCHEMA), "empty")
    assert parameters(nothing) == parameters(SentimentModel.fit(old))


def test_update_job_equals_training_on_both_tables(spark, sf_small):
    tweets = spark.read.parquet(os.path.join(sf_small, "labeled_tweets.parquet")).select("label", "text")
    both = tweets.union(batch.ingest_labeled_csv(spark, sf_small).select("label", "text"))
    want = parameters(SentimentModel.fit(both))
    for _ in range(2):  # the second run finds the delivery learned
        got = {(r.label, r.bucket): tuple(r)[2:] for r in batch.update_sentiment_model(spark, sf_small).collect()}
        assert got == want


@pytest.mark.parametrize("clean", [False, True])
def test_unseen_predictions_equal_models_of_the_other_folds(spark, sf_small, clean):
    corpus = spark.read.parquet(os.path.join(sf_small, "labeled_tweets.parquet")).where("text IS NOT NULL AND label >= 0")
    found = predict_unseen(corpus, 3, clean, ["the"] if clean else [])
    got = Counter((r.tweet_id, r.text, r.predicted_label, tuple(s.raw for s in r.scores)) for r in found.collect())
    want = Counter()
    for fold in range(3):
        model = SentimentModel.fit(corpus.where(f"tweet_id % 3 != {fold}"), clean, ["the"] if clean else [])
        want.update((r.tweet_id, r.text, r.predicted_label, tuple(r.raw_prediction))
                    for r in model.predict(corpus.where(f"tweet_id % 3 = {fold}")).collect())
    assert got == want


def test_mislabeled_tweets(spark, sf_small):
    # Made-up tweets: number 10 is labelled against all others, twice; label 7 is known to its own fold only.
    rows = [(i, 4, "good") for i in range(1, 10)] + [(i, 0, "bad") for i in range(11, 20)] + [(10, 0, "good")] * 2 + [(15, 7, "good")]
    found = {(r.tweet_id, r.label): r for r in find_mislabeled(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {(10, 0), (15, 7)}
    assert (found[10, 0].predicted_label, found[10, 0].rows) == (4, 2) and found[10, 0].margin > 0
    assert found[15, 7].predicted_label == 4 and found[15, 7].margin is None
    assert not find_mislabeled(spark.createDataFrame([(5, 4, "good")], SCHEMA)).collect()

    doubtful = batch.find_mislabeled_tweets(spark, sf_small).collect()
    corpus = spark.read.parquet(os.path.join(sf_small, "labeled_tweets.parquet"))
    raw = {r.label: r for r in compare_preparations(corpus, []).where("preparation = 'raw'").collect()}
    missed = Counter()
    for r in doubtful:
        missed[r.label] += r.rows
        assert r.predicted_label != r.label and (r.margin is None or (r.margin >= 0 and math.isfinite(r.margin)))
    assert {label: r.rows - r.correct for label, r in raw.items() if r.rows != r.correct} == dict(missed)
