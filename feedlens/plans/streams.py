"""Named streaming jobs: each follows the bus in a folder as a stream until caught up.

Each job reads the bus table as a file stream, runs its checkpointed query
with an ``availableNow`` trigger (so it processes everything that has landed
and stops), and returns the table its sink wrote. Running it again with the
same folders resumes from the checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.search import FEED_TOPICS
from feedlens.functions.text import check_search_word
from feedlens.operators.sentiment import SentimentModel
from feedlens.plans.batch import DEFAULT_WORD, saved_model, write_table
from feedlens.plans.workspace import run_dir
from feedlens.sources.tables import ARCHIVE_SCHEMA, BUS_COLUMNS, BUS_SCHEMA, read_table, stream_folder, stream_table
from feedlens.streaming import jobs

# The subscription a single-subscription search follows when none is given.
DEFAULT_SUBSCRIPTION = "sub-get-post"


def bus_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "bus_messages", BUS_SCHEMA)


def archive_topic_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Land the bus stream partitioned by topic and publish date; return the archive."""
    out = out or run_dir(spark, "archive_topic_stream")
    jobs.archive_stream(bus_stream(spark, tables_dir), f"{out}/archive", f"{out}/checkpoint")
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{out}/archive").select(*BUS_COLUMNS, "publish_date")


def subscribe_topic_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Open every subscription as its own checkpointed stream; return what each one received.

    The bus is read once, into an archive by topic that all subscriptions follow.
    """
    out = out or run_dir(spark, "subscribe_topic_stream")
    subs = [(r["subscription"], r["topic"]) for r in
            read_table(spark, tables_dir, "subscriptions").select("subscription", "topic").collect()]
    jobs.archive_stream(bus_stream(spark, tables_dir), f"{out}/archive", f"{out}/archive-checkpoint")
    jobs.subscribe(stream_folder(spark, f"{out}/archive", ARCHIVE_SCHEMA), subs, f"{out}/received", f"{out}/checkpoints")
    return jobs.received(spark, subs, f"{out}/received")


def _interval_search(spark: SparkSession, tables_dir: str, word: str, topics, job: str,
                     out: str | None) -> DataFrame:
    check_search_word(word)
    out = out or run_dir(spark, job)
    jobs.search_intervals(bus_stream(spark, tables_dir), word, topics, f"{out}/partials", f"{out}/checkpoint")
    report = jobs.interval_report(spark, f"{out}/partials", topics)
    return write_table(report, f"{out}/result")


def stream_search_topics(spark: SparkSession, tables_dir: str, word: str = DEFAULT_WORD,
                         out: str | None = None) -> DataFrame:
    """A word's occurrences per topic in every 2-second interval, posts and messages in one stream."""
    return _interval_search(spark, tables_dir, word, list(FEED_TOPICS), "stream_search_topics", out)


def stream_search_subscription(spark: SparkSession, tables_dir: str, subscription: str = DEFAULT_SUBSCRIPTION,
                               word: str = DEFAULT_WORD, out: str | None = None) -> DataFrame:
    """A word's occurrences in every 2-second interval of one subscription's stream."""
    found = (
        read_table(spark, tables_dir, "subscriptions")
        .where(F.col("subscription") == subscription).select("topic").limit(1).collect()
    )
    if not found:
        raise ValueError(f"unknown subscription {subscription!r}")
    report = _interval_search(spark, tables_dir, word, [found[0][0]], "stream_search_subscription", out)
    return report.select("interval_start", "occurrences")


def stream_search_batch_counts(spark: SparkSession, tables_dir: str, word: str = DEFAULT_WORD,
                               out: str | None = None) -> DataFrame:
    """Per micro-batch of the post subscription: rows and tokens containing the word in that batch."""
    check_search_word(word)
    out = out or run_dir(spark, "stream_search_batch_counts")
    stream = stream_table(spark, tables_dir, "bus_messages", BUS_SCHEMA, max_files_per_trigger=1)
    jobs.batch_search_counts(stream, word, list(FEED_TOPICS), f"{out}/batches", f"{out}/checkpoint")
    return jobs.batch_search_report(spark, f"{out}/batches")


def stream_dedupe_deliveries(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each published message once, from the bus stream: its first delivery."""
    out = out or run_dir(spark, "stream_dedupe_deliveries")
    jobs.dedupe_stream(bus_stream(spark, tables_dir), f"{out}/deduped", f"{out}/checkpoint")
    return jobs.deduped_table(spark, f"{out}/deduped")


def stream_saved_searches(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every arriving post and message passed on to the saved searches it matches, for users to read."""
    out = out or run_dir(spark, "stream_saved_searches")
    jobs.pass_on_matches(bus_stream(spark, tables_dir), read_table(spark, tables_dir, "search_terms"),
                         f"{out}/matches", f"{out}/checkpoint")
    return jobs.passed_on_matches(spark, f"{out}/matches")


def upsert_member_directory(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The member directory merged from the stream of published user records, latest record per name."""
    out = out or run_dir(spark, "upsert_member_directory")
    jobs.upsert_members(bus_stream(spark, tables_dir), f"{out}/directory", f"{out}/checkpoint")
    return jobs.member_directory(spark, f"{out}/directory")


def stream_land_typed_feed(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Posts and messages from the bus stream, decoded into one typed table partitioned by topic."""
    out = out or run_dir(spark, "stream_land_typed_feed")
    jobs.land_typed_feed(bus_stream(spark, tables_dir), f"{out}/feed", f"{out}/checkpoint")
    schema = "message_id BIGINT, from_user STRING, to_user STRING, text STRING, publish_time TIMESTAMP, topic STRING"
    return spark.read.schema(schema).parquet(f"{out}/feed").select(
        "topic", "message_id", "from_user", "to_user", "text", "publish_time")


def stream_topic_minute_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Deliveries per topic and publish minute over the bus stream, late arrivals included."""
    out = out or run_dir(spark, "stream_topic_minute_counts")
    jobs.topic_minute_partials(bus_stream(spark, tables_dir), f"{out}/partials", f"{out}/checkpoint")
    return jobs.topic_minute_report(spark, f"{out}/partials")


def stream_sentiment_by_interval(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Predicted sentiment labels of arriving posts, counted in every 2-second publish interval."""
    out = out or run_dir(spark, "stream_sentiment_by_interval")
    jobs.sentiment_intervals(bus_stream(spark, tables_dir), saved_model(spark, tables_dir),
                             f"{out}/partials", f"{out}/checkpoint")
    return write_table(jobs.sentiment_interval_report(spark, f"{out}/partials"), f"{out}/result")


def stream_score_posts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Score each post arriving on the bus stream with the saved sentiment model."""
    out = out or run_dir(spark, "stream_score_posts")
    model = saved_model(spark, tables_dir)
    jobs.score_posts(bus_stream(spark, tables_dir), model, f"{out}/scores", f"{out}/checkpoint")
    schema = "message_id BIGINT, publish_time TIMESTAMP, probability ARRAY<DOUBLE>, predicted_label INT"
    return spark.read.schema(schema).parquet(f"{out}/scores")


# All outputs at once, kept current.

def start_live_feed(spark: SparkSession, bus: str, subscriptions: list[tuple[str, str]], model: SentimentModel,
                    out: str, every: str = "2 seconds") -> list[StreamingQuery]:
    """Follow the bus folder with one stream per output until they are stopped.

    ``subscriptions`` are (name, topic) pairs. Starting again with the same
    ``out`` resumes every stream from its checkpoint.
    """
    def places(output: str) -> tuple[str, str]:
        return f"{out}/{output}", f"{out}/checkpoints/{output}"

    stream = stream_folder(spark, bus, BUS_SCHEMA)
    archiving = jobs.archive_stream(stream, *places("archive"), every=every)
    archive = stream_folder(spark, f"{out}/archive", ARCHIVE_SCHEMA)
    return [
        archiving,
        *jobs.subscribe(archive, subscriptions, *places("subscribed"), every=every),
        jobs.land_typed_feed(stream, *places("typed_feed"), every=every),
        jobs.topic_minute_partials(stream, *places("minute_counts"), every=every),
        jobs.dedupe_stream(stream, *places("deduped"), every=every),
        jobs.upsert_members(stream, *places("members"), every=every),
        jobs.score_posts(stream, model, *places("scored_posts"), every=every),
    ]


def live_feed_report(spark: SparkSession, subscriptions: list[tuple[str, str]], out: str) -> DataFrame:
    """Rows and latest publish time of each output of ``start_live_feed``."""
    outputs = {
        "subscribed": jobs.received(spark, subscriptions, f"{out}/subscribed"),
        "typed_feed": spark.read.schema("publish_time TIMESTAMP, topic STRING").parquet(f"{out}/typed_feed"),
        "minute_counts": jobs.topic_minute_report(spark, f"{out}/minute_counts").withColumnRenamed("minute", "publish_time"),
        "deduped": jobs.deduped_table(spark, f"{out}/deduped"),
        "members": jobs.member_directory(spark, f"{out}/members"),
        "scored_posts": spark.read.schema("publish_time TIMESTAMP").parquet(f"{out}/scored_posts"),
    }
    return reduce(DataFrame.union, [
        rows.agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows"), F.max("publish_time").alias("latest"))
        for name, rows in outputs.items()])
