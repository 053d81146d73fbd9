"""Named batch jobs: each reads the feed's tables from a folder and returns its result.

Every job takes ``(spark, tables_dir)`` plus optional parameters, reads whole
tables (nothing is sampled or capped) and returns a DataFrame. Jobs whose
purpose is to persist something (a result table, a model, a quarantine) write
it under the session's shared work folder and return the written table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.envelope import POST, encode_messages, encode_posts, encode_users
from feedlens.functions.text import whitespace_tokens
from feedlens.functions.timecols import utc_date
from feedlens.operators import audience as audience_ops
from feedlens.operators import bus as bus_ops
from feedlens.operators import corpus as corpus_ops
from feedlens.operators import publish as publish_ops
from feedlens.operators import search as search_ops
from feedlens.operators import trends as trend_ops
from feedlens.operators.search_index import SearchIndex
from feedlens.operators.sentiment import (
    FORMAT_VERSION,
    SentimentModel,
    compare_preparations,
    evaluate_holdout as evaluate_holdout_op,
    find_mislabeled,
)
from feedlens.operators.themes import find_themes
from feedlens.plans.workspace import read_checked, run_dir, work_root, write_checked, write_table
from feedlens.sources.csv_lines import CORPUS_COLUMNS, check_csv_records, read_corpus_files, read_word_file
from feedlens.sources.tables import read_bus, read_table, read_word_list, table_path, topic_key
from feedlens.sources.transport import FolderTransport

# The word the feed searches for when none is given.
DEFAULT_WORD = "the"


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labeled_tweets", spread_out=True)


def _stop_words(spark: SparkSession, tables_dir: str):
    """The stop words as a list when small enough to inline, else as their table."""
    table = read_table(spark, tables_dir, "stop_words")
    words = read_word_list(spark, table)
    return table.select("word").where(F.col("word").isNotNull()) if words is None else words


# Search over the stored feed.

def search_word_count(spark: SparkSession, tables_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    """Occurrences of a word in stored posts and messages, per topic and in total, written as a table."""
    result = search_ops.count_occurrences(read_bus(spark, tables_dir), word)
    return write_table(result, run_dir(spark, "search_word_count"))


def search_all_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored-feed word count for every saved search term over the topics it lists."""
    return search_ops.search_all_terms(read_bus(spark, tables_dir), read_table(spark, tables_dir, "search_terms"))


def matching_tokens(spark: SparkSession, tables_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    return search_ops.matching_tokens(read_bus(spark, tables_dir), word)


def explode_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_ops.explode_words(read_bus(spark, tables_dir))


def search_by_author(spark: SparkSession, tables_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    return search_ops.search_by_author(read_bus(spark, tables_dir), word)


def search_daily_trend(spark: SparkSession, tables_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    return search_ops.search_daily_trend(read_bus(spark, tables_dir), word)


def search_term_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved search term's occurrences per topic and UTC day, to chart all terms at once."""
    return search_ops.search_term_trend(read_bus(spark, tables_dir), read_table(spark, tables_dir, "search_terms"))


def build_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a search index of stored posts and messages; ``SearchIndex.count`` counts any search word from it."""
    index = SearchIndex.build(read_bus(spark, tables_dir), run_dir(spark, "build_search_index"))
    return index.tokens().drop("part")


def trending_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most used hashtags per topic and UTC day, each published message counted once."""
    return trend_ops.trending_hashtags(read_bus(spark, tables_dir), k)


def mention_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who mentions whom in published posts and messages, with distinct message counts."""
    return trend_ops.mention_graph(read_bus(spark, tables_dir))


# The bus archive.

def decode_bus_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus_ops.decode_payload(read_bus(spark, tables_dir))


def decode_user_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus_ops.decode_users(read_bus(spark, tables_dir))


def decode_post_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus_ops.decode_posts(read_bus(spark, tables_dir))


def decode_message_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus_ops.decode_messages(read_bus(spark, tables_dir))


def encode_user_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_users(read_table(spark, tables_dir, "members", spread_out=True))


def encode_post_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_posts(read_table(spark, tables_dir, "posts", spread_out=True))


def encode_message_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_messages(read_table(spark, tables_dir, "direct_messages", spread_out=True))


def encode_wire_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus_ops.wire_json(read_bus(spark, tables_dir))


def validate_bus_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write passing envelopes to a validated table and failing ones, with reasons, to a quarantine.

    Both come from one pass: ``<run>/checked/status=valid`` (by topic) and
    ``<run>/checked/status=quarantine``. Returns the quarantine.
    """
    checked = bus_ops.check_envelopes(read_bus(spark, tables_dir)).withColumn("topic_key", topic_key(F.col("topic")))
    path = write_checked(checked, run_dir(spark, "validate_bus_envelopes") + "/checked",
                         F.size("reasons") == 0, partition_by=["topic_key"])
    schema = checked.schema.add("status", "string")
    return read_checked(spark, path, schema, "quarantine").select("message_id", "topic", "received_at", "reasons")


def dedupe_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus_ops.dedupe_deliveries(read_bus(spark, tables_dir))


def late_delivery_report(spark: SparkSession, tables_dir: str, late_after: float = 60.0) -> DataFrame:
    return bus_ops.late_delivery_report(read_bus(spark, tables_dir), late_after)


def author_post_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus_ops.author_post_activity(read_bus(spark, tables_dir))


def direct_message_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus_ops.direct_message_pairs(read_bus(spark, tables_dir))


def subscription_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which messages each subscription never acknowledged, and whether they were delivered again."""
    return bus_ops.audit_subscriptions(read_bus(spark, tables_dir, spread_out=False), *(
        read_table(spark, tables_dir, name) for name in ("subscriptions", "subscription_acks")))


def subscription_ack_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each subscription takes to acknowledge its messages, per UTC day, to find slow subscribers."""
    return bus_ops.ack_delays(read_bus(spark, tables_dir, spread_out=False), *(
        read_table(spark, tables_dir, name) for name in ("subscriptions", "subscription_acks")),
        path=run_dir(spark, "subscription_ack_delay"))


def discover_post_themes(spark: SparkSession, tables_dir: str, themes: int = 20) -> DataFrame:
    """What people post about: themes with their number of posts and typical words, largest first.

    Each post's theme is written under the run's folder.
    """
    posts = bus_ops.decode_posts(bus_ops.dedupe_deliveries(read_bus(spark, tables_dir).where(F.col("topic") == POST)))
    cleaned = corpus_ops.clean_posts(posts.withColumnRenamed("message_id", "post_id"), _stop_words(spark, tables_dir))
    return find_themes(cleaned.select("post_id", "tokens"), run_dir(spark, "discover_post_themes"), themes)


def member_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published users per age band and month of joining."""
    directory = bus_ops.latest_per_name(bus_ops.member_records(read_bus(spark, tables_dir)))
    return audience_ops.member_age_profile(directory, read_table(spark, tables_dir, "members"))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the users who first published in a week publish again in each later week."""
    return audience_ops.user_retention(read_bus(spark, tables_dir, spread_out=False))


def rank_influential_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users ranked by the direct messages they get from users who are themselves much written to."""
    pairs = bus_ops.direct_message_pairs(read_bus(spark, tables_dir, spread_out=False))
    return audience_ops.rank_users(pairs, run_dir(spark, "rank_influential_users"))


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus_ops.approx_distinct_authors(read_bus(spark, tables_dir))


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus_ops.approx_text_length_quantiles(read_bus(spark, tables_dir))


def approx_heavy_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus_ops.heavy_tokens(read_bus(spark, tables_dir))


# The labelled corpus.

def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.normalize_texts(_corpus(spark, tables_dir))


def strip_retweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.strip_retweets(_corpus(spark, tables_dir))


def strip_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.strip_mentions(_corpus(spark, tables_dir))


def strip_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.strip_hashtags(_corpus(spark, tables_dir))


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.strip_urls(_corpus(spark, tables_dir))


def split_nonword(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.split_nonword(_corpus(spark, tables_dir))


def filter_alpha_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.filter_alpha_tokens(_corpus(spark, tables_dir))


def tokenize_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.tokenize_texts(_corpus(spark, tables_dir))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.remove_stopwords(_corpus(spark, tables_dir), _stop_words(spark, tables_dir))


def clean_tweet_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the corpus with stop words read from their table and write the cleaned corpus."""
    cleaned = corpus_ops.clean_corpus(_corpus(spark, tables_dir), _stop_words(spark, tables_dir))
    return write_table(cleaned, run_dir(spark, "clean_tweet_corpus"))


def clean_word_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = corpus_ops.clean_corpus(_corpus(spark, tables_dir), _stop_words(spark, tables_dir), word_safe=True)
    return cleaned.select("tweet_id", "label", "tokens")


def clean_feed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = read_table(spark, tables_dir, "posts", spread_out=True)
    return corpus_ops.clean_posts(posts, _stop_words(spark, tables_dir))


def corpus_token_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.token_frequencies(_corpus(spark, tables_dir))


def top_terms_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.top_terms_per_class(_corpus(spark, tables_dir), _stop_words(spark, tables_dir))


def conflicting_training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.conflicting_labels(_corpus(spark, tables_dir))


def validate_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.training_row_problems(_corpus(spark, tables_dir))


def hashing_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.term_frequency_rows(_corpus(spark, tables_dir))


def hashing_tf_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.legacy_term_frequency_rows(_corpus(spark, tables_dir))


def labeled_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.labeled_examples(_corpus(spark, tables_dir))


def ingest_labeled_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse raw CSV records with the explicit six-column schema; write the typed corpus and a quarantine."""
    lines = read_table(spark, tables_dir, "tweet_csv_lines", spread_out=True)
    checked = check_csv_records(lines)
    path = write_checked(checked, run_dir(spark, "ingest_labeled_csv") + "/checked", F.size("reasons") == 0)
    schema = checked.schema.add("status", "string")
    return read_checked(spark, path, schema, "valid").select("line_no", *CORPUS_COLUMNS)


def load_training_files(spark: SparkSession, corpus: str, stop_words: str) -> DataFrame:
    """The training corpus from a folder of CSV files, with tokens free of the words in a text file."""
    rows, table = read_corpus_files(spark, corpus), read_word_file(spark, stop_words)
    words = read_word_list(spark, table)
    return corpus_ops.without_stop_words(rows, whitespace_tokens("text"), table if words is None else words)


# The sentiment model.

def table_state(spark: SparkSession, tables_dir: str, table: str) -> str:
    """A key for the present files of a table, by their names, sizes and modification times."""
    path = table_path(tables_dir, table)
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    state = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha256(f"{path} {state[0]} {state[1]}".encode()).hexdigest()


def model_path(spark: SparkSession, tables_dir: str, name: str = "sentiment") -> str:
    """Where the model trained on a folder's corpus is kept, one per folder and state of its files.

    A changed corpus gets a new model.
    """
    return f"{work_root(spark)}/models/{name}-v{FORMAT_VERSION}/{table_state(spark, tables_dir, 'labeled_tweets')}"


def train_and_report(spark: SparkSession, tables_dir: str, clean: bool = False, path: str | None = None) -> DataFrame:
    """Train on the whole corpus, save the model (replacing an earlier one) and return its parameter table.

    Invalid rows are skipped; they are written next to the model with their reasons.
    """
    corpus = _corpus(spark, tables_dir)
    stop_words = _stop_words(spark, tables_dir) if clean else []
    if isinstance(stop_words, DataFrame):  # the model carries its stop words, however many
        stop_words = [r[0] for r in stop_words.distinct().collect()]
    path = path or model_path(spark, tables_dir, "sentiment-clean" if clean else "sentiment")
    model = SentimentModel.fit(corpus, clean=clean, stop_words=stop_words)
    model.save(spark, path)
    corpus_ops.training_row_problems(corpus).write.mode("overwrite").parquet(f"{path}-skipped")
    return model.report()


def train_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_and_report(spark, tables_dir)


def train_on_clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_and_report(spark, tables_dir, clean=True)


def load_if_saved(spark: SparkSession, path: str) -> SentimentModel | None:
    try:
        return SentimentModel.load(spark, path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return None


def saved_model(spark: SparkSession, tables_dir: str) -> SentimentModel:
    """Load the model trained on this folder's corpus, training and saving it first if none is saved."""
    path = model_path(spark, tables_dir)
    model = load_if_saved(spark, path)
    if model is None:
        SentimentModel.fit(_corpus(spark, tables_dir)).save(spark, path)
        model = SentimentModel.load(spark, path)
    return model


def update_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teach the saved model the tweets of a newly delivered CSV and return its new parameter table.

    Only the new records are read. The model keeps the names of its deliveries,
    so repeating one after a crash teaches nothing twice. Rejected records are
    quarantined under the run's folder with their reasons.
    """
    path = model_path(spark, tables_dir, "sentiment-updated")
    model = load_if_saved(spark, path) or saved_model(spark, tables_dir)
    delivery = table_state(spark, tables_dir, "tweet_csv_lines")
    if delivery not in model.deliveries:
        checked = write_checked(check_csv_records(read_table(spark, tables_dir, "tweet_csv_lines", spread_out=True)),
                                run_dir(spark, "update_sentiment_model") + "/checked", F.size("reasons") == 0)
        model = model.learn(read_checked(spark, checked, "label INT, text STRING, status STRING", "valid"), delivery)
        model.save(spark, path)
    return model.report()


def _score(model: SentimentModel, requests: DataFrame) -> DataFrame:
    return model.predict(requests.select("request_id", "text")).select(
        "request_id", "text", "raw_prediction", "probability", "prediction", "predicted_label")


def score_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every request with the saved model; nothing is retrained when a model is saved."""
    requests = read_table(spark, tables_dir, "score_requests", spread_out=True)
    return _score(saved_model(spark, tables_dir), requests)


def train_then_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the model, then score the requests with the model just saved."""
    path = run_dir(spark, "train_then_score") + "/model"
    SentimentModel.fit(_corpus(spark, tables_dir)).save(spark, path)
    requests = read_table(spark, tables_dir, "score_requests", spread_out=True)
    return _score(SentimentModel.load(spark, path), requests)


def evaluate_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate_holdout_op(_corpus(spark, tables_dir))


def compare_text_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether cleaning tweets before training makes the sentiment model better."""
    stop_words = [r[0] for r in read_table(spark, tables_dir, "stop_words").where("word IS NOT NULL").distinct().collect()]
    return compare_preparations(_corpus(spark, tables_dir), stop_words)


def find_mislabeled_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training tweets whose label is probably wrong, for review; the largest margins are the most doubtful."""
    return find_mislabeled(_corpus(spark, tables_dir))


def _scored_feed(spark: SparkSession, tables_dir: str, topics) -> DataFrame:
    """Every delivery of the given topics with non-null text, scored by the saved model.

    Scoring is a per-row projection, so it runs before any shuffle; the jobs
    below then drop redeliveries on small columns (ids and labels) instead of
    shuffling the texts.
    """
    rows = search_ops.feed_rows(read_bus(spark, tables_dir), topics).where(F.col("text").isNotNull())
    return saved_model(spark, tables_dir).predict(rows)


def _first_delivery(scored: DataFrame, *cols) -> DataFrame:
    """One row per (topic, message_id): the earliest delivery's ``cols``."""
    order = F.struct("received_at", "predicted_label")
    first = F.min_by(F.struct(*cols), order).alias("f")
    return scored.groupBy("topic", "message_id").agg(first).select("topic", "message_id", "f.*")


def sentiment_by_topic_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted labels of every published post and message, counted per topic and UTC day."""
    scored = _scored_feed(spark, tables_dir, search_ops.FEED_TOPICS).withColumn("day", utc_date("publish_time"))
    messages = _first_delivery(scored, "day", "predicted_label")
    return messages.groupBy("topic", "day", "predicted_label").agg(F.count(F.lit(1)).alias("messages"))


def sentiment_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's posts with their predicted sentiment summarised."""
    model = saved_model(spark, tables_dir)
    positive = model.labels.index(4) if 4 in model.labels else None
    p_pos = F.col("probability")[positive] if positive is not None else F.lit(None).cast("double")
    scored = _scored_feed(spark, tables_dir, ["post"]).select(
        "topic", "message_id", "received_at", "predicted_label",
        F.col("attributes").getItem("user").alias("author"), p_pos.alias("p_pos"))
    posts = _first_delivery(scored, "author", "predicted_label", "p_pos")
    return posts.groupBy("author").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("predicted_label") == 4, True)).alias("positive"),
        F.count(F.when(F.col("predicted_label") == 0, True)).alias("negative"),
        F.avg("p_pos").alias("mean_positive_probability"),
    )


def search_term_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted sentiment of the published posts and messages that contain each saved search term."""
    messages = search_ops.feed_rows(bus_ops.dedupe_deliveries(read_bus(spark, tables_dir))).where("text IS NOT NULL")
    scored = saved_model(spark, tables_dir).predict(messages).select("topic", "predicted_label", F.lower("text").alias("lowered"))
    terms = read_table(spark, tables_dir, "search_terms").distinct()
    counts = search_ops.match_words(scored, "lowered", terms).groupBy("topic", "needle", "predicted_label").agg(
        F.count(F.lit(1)).alias("messages"))
    return counts.join(search_ops.listed_words(terms), ["topic", "needle"]).select(
        "term_id", "topic", "predicted_label", "messages")


# Publishing.

def _feed_inputs(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "members"), read_table(spark, tables_dir, "posts"),
            read_table(spark, tables_dir, "direct_messages"))


def publish_feed_records(spark: SparkSession, tables_dir: str, bus: str | None = None,
                         publish_id: str | None = None) -> DataFrame:
    """Publish members, posts and direct messages to the topic-partitioned bus; return what was appended.

    Rows with a null payload are quarantined next to the bus instead of published.
    Repeating a call with the same ``publish_id`` publishes nothing twice.
    """
    members, posts, messages = _feed_inputs(spark, tables_dir)
    out = run_dir(spark, "publish_feed_records")
    publish_ops.unpublishable(members, posts, messages).write.mode("overwrite").parquet(f"{out}/quarantine")
    appended = write_table(publish_ops.feed_envelopes(members, posts, messages), f"{out}/appended")
    publish_ops.publish(appended, bus or f"{out}/bus", publish_id)
    return appended.select("id", "topic", "data", "attributes")


def publish_batched_report(spark: SparkSession, tables_dir: str, transport=None) -> DataFrame:
    """Send every envelope through a transport in bounded per-topic requests; report what was sent.

    Without a transport, requests are written as JSON files under the run's folder.
    """
    members, posts, messages = _feed_inputs(spark, tables_dir)
    transport = transport or FolderTransport(run_dir(spark, "publish_batched_report") + "/requests")
    report = publish_ops.publish_batched(publish_ops.feed_envelopes(members, posts, messages), transport)
    return write_table(report, run_dir(spark, "publish_batched_report") + "/report")
