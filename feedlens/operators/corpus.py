"""Jobs over the labelled tweet corpus: cleaning, tokens, term statistics and checks.

All per-tweet work is a projection of built-in expressions, so it stays in
the scan's tasks; only the statistics jobs shuffle, and those combine their
counts map-side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import cleaning
from feedlens.functions.hashing import legacy_bucket, sparse_entries, with_term_features
from feedlens.functions.text import whitespace_tokens


def valid_training_rows(corpus: DataFrame) -> DataFrame:
    """Rows a model may train on: non-null text and a non-null, non-negative label."""
    return corpus.where(F.col("text").isNotNull() & F.col("label").isNotNull() & (F.col("label") >= 0))


def training_row_problems(corpus: DataFrame) -> DataFrame:
    """Rows training must skip, with the rules they fail in a fixed order."""
    checks = [
        ("null_label", F.col("label").isNull()),
        ("negative_label", F.col("label") < 0),
        ("null_text", F.col("text").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda r: r.isNotNull())
    return corpus.select("tweet_id", "label", reasons.alias("reasons")).where(F.size("reasons") > 0)


def text_step(corpus: DataFrame, step) -> DataFrame:
    """One cleaning step applied to each tweet's normalized text."""
    return corpus.select("tweet_id", step(cleaning.normalize("text")).alias("text"))


def normalize_texts(corpus: DataFrame) -> DataFrame:
    return corpus.select("tweet_id", cleaning.normalize("text").alias("text"))


def strip_retweets(corpus: DataFrame) -> DataFrame:
    return text_step(corpus, cleaning.strip_retweets)


def strip_mentions(corpus: DataFrame) -> DataFrame:
    return text_step(corpus, cleaning.strip_mentions)


def strip_hashtags(corpus: DataFrame) -> DataFrame:
    return text_step(corpus, cleaning.strip_hashtags)


def strip_urls(corpus: DataFrame) -> DataFrame:
    return text_step(corpus, cleaning.strip_urls)


def split_nonword(corpus: DataFrame) -> DataFrame:
    return corpus.select("tweet_id", cleaning.split_nonword(cleaning.normalize("text")).alias("tokens"))


def filter_alpha_tokens(corpus: DataFrame) -> DataFrame:
    tokens = cleaning.alpha_tokens(cleaning.split_nonword(cleaning.normalize("text")))
    return corpus.select("tweet_id", tokens.alias("tokens"))


def tokenize_texts(corpus: DataFrame) -> DataFrame:
    """The classifier's tokens: lower-case, split on single white-space characters."""
    return corpus.select("tweet_id", whitespace_tokens("text").alias("tokens"))


StopWords = Sequence[str] | DataFrame


def drop_words_by_join(df: DataFrame, tokens_col: str, words: DataFrame) -> DataFrame:
    """Remove tokens found in a large word table, keeping order and repeats.

    Used when the word list is too large to inline into the plan: tokens are
    exploded with their positions, joined with the words (nothing is broadcast
    unless Spark finds it small), and each row's survivors are put back in
    order. Only a row's first token carries the row's own columns. A row's group
    holds only that row's tokens.
    """
    others = [c for c in df.columns if c != tokens_col]
    numbered = df.select(F.monotonically_increasing_id().alias("_row"), F.struct(*others).alias("_own"),
                         F.col(tokens_col).alias("_tokens"))
    tokens = numbered.select("_row", "_own", F.col("_tokens").isNull().alias("_none"),
                             F.posexplode_outer("_tokens").alias("_pos", "_token"))
    tokens = tokens.withColumn("_own", F.when(F.coalesce("_pos", F.lit(0)) == 0, F.col("_own")))
    listed = words.select(F.col(words.columns[0]).alias("_word")).distinct()
    kept = F.when(F.col("_word").isNull() & F.col("_pos").isNotNull(), F.struct("_pos", "_token"))
    rows = (
        tokens.join(listed, F.col("_token") == F.col("_word"), "left")
        .groupBy("_row")
        .agg(F.first("_own", ignorenulls=True).alias("_own"), F.first("_none").alias("_none"),
             F.array_sort(F.collect_list(kept)).alias("_kept"))
    )
    survivors = F.when(~F.col("_none"), F.transform("_kept", lambda p: p["_token"]))
    return rows.select(*(survivors.alias(c) if c == tokens_col else F.col("_own")[c].alias(c) for c in df.columns))


def without_stop_words(df: DataFrame, tokens: Column, stop_words: StopWords, out: str = "tokens") -> DataFrame:
    """Add ``out``: ``tokens`` without stop words, inlined for a word list or joined for a word table."""
    if isinstance(stop_words, DataFrame):
        return drop_words_by_join(df.withColumn(out, tokens), out, stop_words)
    return df.withColumn(out, cleaning.remove_words(tokens, stop_words))


def remove_stopwords(corpus: DataFrame, stop_words: StopWords) -> DataFrame:
    return without_stop_words(corpus.select("tweet_id", "text"), whitespace_tokens("text"), stop_words).select(
        "tweet_id", "tokens")


def _cleaned(df: DataFrame, stop_words: StopWords, word_safe: bool = False) -> DataFrame:
    letters = cleaning.alpha_tokens(cleaning.split_nonword(cleaning.cleaned_text("text", word_safe)))
    return without_stop_words(df, letters, stop_words).withColumn("clean_text", cleaning.join_tokens("tokens"))


def clean_corpus(corpus: DataFrame, stop_words: StopWords, word_safe: bool = False) -> DataFrame:
    """Every tweet cleaned into letter-only, stop-word-free tokens and their joined text."""
    return _cleaned(corpus.select("tweet_id", "label", "text"), stop_words, word_safe).select(
        "tweet_id", "label", "tokens", "clean_text")


def clean_posts(posts: DataFrame, stop_words: StopWords) -> DataFrame:
    """Every post's text run through the tweet cleaner."""
    return _cleaned(posts.select("post_id", "text"), stop_words).select("post_id", "tokens", "clean_text")


def token_frequencies(corpus: DataFrame) -> DataFrame:
    """Per distinct non-empty whitespace token: total occurrences and corpus rows holding it.

    Each row contributes its tokens once as occurrences and its distinct tokens
    once as rows, in one explode, so a single map-side-combined aggregate
    gives both counts.
    """
    tokens = F.filter(whitespace_tokens("text"), lambda t: t != "")
    marks = F.concat(
        F.transform(tokens, lambda t: F.struct(t.alias("token"), F.lit(1).alias("occ"), F.lit(0).alias("row"))),
        F.transform(F.array_distinct(tokens), lambda t: F.struct(t.alias("token"), F.lit(0).alias("occ"), F.lit(1).alias("row"))),
    )
    return (
        corpus.where(F.col("text").isNotNull())
        .select(F.inline(marks))
        .groupBy("token")
        .agg(F.sum("occ").cast("long").alias("occurrences"), F.sum("row").cast("long").alias("tweets"))
    )


def top_terms_per_class(corpus: DataFrame, stop_words: StopWords, k: int = 20, spread: int = 64) -> DataFrame:
    """The ``k`` most frequent cleaned tokens of each label, ties by token in code-point order.

    Counts are combined per (label, token); the top ``k`` is then taken in two
    steps, first inside ``spread`` hash slices of each label and then over the
    at most ``spread * k`` survivors, so no task ever ranks a whole vocabulary.
    """
    cleaned = clean_corpus(valid_training_rows(corpus), stop_words)
    counts = (
        cleaned.select("label", F.explode("tokens").alias("token"))
        .groupBy("label", "token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    order = [F.col("occurrences").desc(), F.col("token").asc()]
    slice_ = F.pmod(F.xxhash64("token"), F.lit(spread))
    local = counts.withColumn("r", F.row_number().over(Window.partitionBy("label", slice_).orderBy(*order)))
    survivors = local.where(F.col("r") <= k).drop("r")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "label", F.col("rank").cast("int"), "token", F.col("occurrences").cast("long"))


def conflicting_labels(corpus: DataFrame) -> DataFrame:
    """Tweets carrying two or more distinct non-null labels, with all their rows counted."""
    return (
        corpus.groupBy("tweet_id")
        .agg(F.array_sort(F.collect_set("label")).alias("labels"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("labels") >= 2)
    )


def term_frequency_rows(corpus: DataFrame, keep_label: bool = False) -> DataFrame:
    """Per tweet and bucket: the count of its classifier tokens hashed there."""
    rows = corpus.where(F.col("text").isNotNull()).select(
        "tweet_id", *(["label"] if keep_label else []), whitespace_tokens("text").alias("tokens"))
    feats = with_term_features(rows, "tokens")
    label = [F.col("label").cast("double").alias("label")] if keep_label else []
    return feats.select("tweet_id", *label, F.inline(sparse_entries("features")))


def legacy_term_frequency_rows(corpus: DataFrame) -> DataFrame:
    """As ``term_frequency_rows``, bucketed with the older term hash.

    Each row's buckets are sorted and the length of every run is its count, so
    nothing leaves the row.
    """
    buckets = F.sort_array(F.transform(whitespace_tokens("text"), lambda t: legacy_bucket(t))).alias("buckets")
    rows = corpus.where(F.col("text").isNotNull()).select("tweet_id", buckets)
    places = F.transform("buckets", lambda b, i: F.when(~b.eqNullSafe(F.get("buckets", i + 1)), i + 1))
    rows = rows.withColumn("ends", F.filter(places, lambda i: i.isNotNull()))
    runs = F.transform("ends", lambda end, i: F.struct(
        F.get("buckets", end - 1).alias("bucket"), (end - F.coalesce(F.get("ends", i - 1), F.lit(0))).cast("double").alias("tf")))
    return rows.select("tweet_id", F.inline(runs))


def labeled_examples(corpus: DataFrame) -> DataFrame:
    """Valid training rows as (tweet_id, label as double, bucket, tf)."""
    return term_frequency_rows(valid_training_rows(corpus), keep_label=True)
