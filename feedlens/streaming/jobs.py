"""Structured Streaming jobs over the bus.

Every job takes a streaming DataFrame of envelopes, writes through a
checkpointed sink and can be stopped and restarted: the checkpoint records
which files each micro-batch consumed, so a restart resumes where the last
committed batch ended and never repeats a row.

Counts per interval are exact and never cumulative: each micro-batch lands its
own partial counts, older ones are merged level by level, and the report sums
the partials. This needs no state store and no watermark, so a delivery that
arrives days late still counts in the interval it was published in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedlens.functions.envelope import MESSAGE, POST
from feedlens.functions.text import decode_utf8, word_occurrences
from feedlens.functions.timecols import floor_to_seconds, utc_date
from feedlens.operators.bus import dedupe_deliveries, latest_per_name, member_records
from feedlens.operators.search import FEED_TOPICS, matching_rows
from feedlens.operators.sentiment import SentimentModel
from feedlens.sources.tables import BUS_COLUMNS, BUS_SCHEMA, topic_key
from feedlens.streaming.results import LevelledResults, add_up, landed_results

# The search reports per 2-second interval of publish time.
INTERVAL_SECONDS = 2

RECEIVED_SCHEMA = "message_id BIGINT, topic STRING, data BINARY, attributes MAP<STRING,STRING>, publish_time TIMESTAMP"
MATCH_SCHEMA = ("term_id BIGINT, content STRING, topic STRING, message_id BIGINT, from_user STRING, text STRING, "
                "publish_time TIMESTAMP")
MEMBER_SCHEMA = "name STRING, age INT, publish_time TIMESTAMP, message_id BIGINT"


def run_until_caught_up(writer: DataStreamWriter, path: str | None = None,
                        every: str | None = None) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as needed, then stop.

    With ``every`` (such as ``"2 seconds"``) the query instead keeps running,
    one micro-batch per interval, and is returned while it runs.
    """
    if every:
        writer = writer.trigger(processingTime=every)
        return writer.start(path) if path else writer.start()
    query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def land_results(stream: DataFrame, result: Callable[[DataFrame, int], DataFrame], merge: Callable[[DataFrame], DataFrame],
                 folder: str, checkpoint: str, every: str | None = None, fan: int = 8) -> StreamingQuery:
    """Land ``result(batch, batch_id)`` of each micro-batch; ``merge`` combines those of several batches."""
    results = LevelledResults(stream.sparkSession, folder, merge, fan)

    def land(batch: DataFrame, batch_id: int) -> None:
        results.land(result(batch, batch_id), batch_id)

    return run_until_caught_up(stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint), every=every)


def per_batch_partials(stream: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                       folder: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Aggregate each micro-batch on its own and land its partial results, all of which can be summed."""
    return land_results(stream, lambda batch, _: batch.groupBy(*keys).agg(*aggs), add_up(*keys), folder, checkpoint, every)


# Landing and subscribing.

def archive_stream(stream: DataFrame, archive: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Land every delivery as it comes, partitioned by topic and UTC publish date (no dedupe).

    Folders are named by ``topic_key``, so that any topic keeps its value. Each
    micro-batch is rebalanced by topic and date before writing: a small
    topic-day is written by one task, a large one by as many as its volume
    needs, so files come out at a useful size either way.
    """
    rows = stream.select(*BUS_COLUMNS, topic_key(F.col("topic")).alias("topic_key"),
                         utc_date("publish_time").alias("publish_date")).hint("rebalance", "topic_key", "publish_date")
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy("topic_key", "publish_date")
        .option("checkpointLocation", checkpoint)
    )
    return run_until_caught_up(writer, archive, every)


def of_topics(archive: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Archived rows of exactly these topics; the folders of others are not read. For tables and streams."""
    keys = [topic_key(F.lit(topic)) for topic in topics]
    return archive.where(F.col("topic_key").isin(keys) & F.col("topic").isin(list(topics)))


def subscribe(archive: DataFrame, subscriptions: Sequence[tuple[str, str]], folder: str,
              checkpoints: str, every: str | None = None) -> list[StreamingQuery]:
    """Open one stream per subscription, each with its own checkpoint, landing its topic's envelopes.

    ``archive`` is what ``archive_stream`` lands, read as a stream, so each
    subscription reads its own topic's files only. Two subscriptions on one
    topic each receive every row; odd topics reach none. All streams run side
    by side.
    """
    queries = []
    for name, topic in subscriptions:
        rows = of_topics(archive, [topic]).select("message_id", "topic", "data", "attributes", "publish_time")
        writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{checkpoints}/{name}")
        trigger = {"processingTime": every} if every else {"availableNow": True}
        queries.append(writer.trigger(**trigger).start(f"{folder}/{name}"))
    if not every:
        for query in queries:
            query.awaitTermination()
    return queries


def received(spark: SparkSession, subscriptions: Sequence[tuple[str, str]], folder: str) -> DataFrame:
    """What each subscription has received: only rows its stream has committed."""
    parts = [spark.read.schema(RECEIVED_SCHEMA).parquet(f"{folder}/{name}").select(
        F.lit(name).alias("subscription"), "*") for name, _ in subscriptions]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame(
        [], "subscription STRING, " + RECEIVED_SCHEMA)


def land_typed_feed(stream: DataFrame, table: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Decode post and message envelopes into one typed feed table, partitioned by topic."""
    attrs = F.col("attributes")
    rows = stream.where(F.col("topic").isin(list(FEED_TOPICS))).select(
        "topic",
        "message_id",
        F.when(F.col("topic") == POST, attrs.getItem("user")).otherwise(attrs.getItem("fromUser")).alias("from_user"),
        F.when(F.col("topic") == MESSAGE, attrs.getItem("toUser")).alias("to_user"),
        decode_utf8("data").alias("text"),
        "publish_time",
    )
    writer = rows.writeStream.format("parquet").partitionBy("topic").option("checkpointLocation", checkpoint)
    return run_until_caught_up(writer, table, every)


# Counting.

def search_intervals(stream: DataFrame, word: str, topics: Sequence[str], partials: str,
                     checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Land per-batch occurrences of ``word`` per topic and 2-second publish interval.

    One streaming query covers all ``topics``; pass ``every="2 seconds"`` to keep
    it running live and read the report with ``interval_report`` at any time.
    """
    rows = stream.where(F.col("topic").isin(list(topics))).select(
        "topic",
        floor_to_seconds("publish_time", INTERVAL_SECONDS).alias("interval_start"),
        word_occurrences(decode_utf8("data"), word).alias("occ"),
    )
    return per_batch_partials(rows, ["topic", "interval_start"], [F.sum("occ").alias("occurrences")],
                              partials, checkpoint, every)


def interval_grid(partials: DataFrame) -> DataFrame:
    """``interval_start`` of every interval from the first to the last one in ``partials``."""
    first, last = partials.agg(F.min(F.unix_seconds("interval_start")), F.max(F.unix_seconds("interval_start"))).first()
    span = (0, 0) if first is None else (first, last + 1)
    return partials.sparkSession.range(*span, INTERVAL_SECONDS).select(F.timestamp_seconds("id").alias("interval_start"))


def interval_report(spark: SparkSession, partials: str, topics: Sequence[str]) -> DataFrame:
    """Sum the partials per topic and interval; every interval between the first and last is present."""
    schema = "topic STRING, interval_start TIMESTAMP, occurrences BIGINT"
    counts = landed_results(spark, partials, schema)
    zeros = interval_grid(counts).select(
        F.explode(F.array(*map(F.lit, topics))).alias("topic"), "interval_start", F.lit(0).cast("long").alias("occurrences"))
    return counts.unionByName(zeros).groupBy("topic", "interval_start").agg(
        F.sum("occurrences").cast("long").alias("occurrences"))


def batch_search_counts(stream: DataFrame, word: str, topics: Sequence[str], folder: str,
                        checkpoint: str, every: str | None = None) -> StreamingQuery:
    """For each micro-batch, the number of tokens containing ``word`` in that batch only."""
    occ = word_occurrences(decode_utf8("data"), word)
    rows = stream.where(F.col("topic").isin(list(topics))).select(occ.alias("occ"))

    def count(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.agg(F.lit(batch_id).cast("long").alias("batch_id"), F.count(F.lit(1)).alias("messages"),
                         F.coalesce(F.sum("occ"), F.lit(0)).cast("long").alias("occurrences"))

    return land_results(rows, count, lambda counts: counts, folder, checkpoint, every)


def batch_search_report(spark: SparkSession, folder: str) -> DataFrame:
    return landed_results(spark, folder, "batch_id BIGINT, messages BIGINT, occurrences BIGINT")


def topic_minute_partials(stream: DataFrame, partials: str, checkpoint: str,
                          every: str | None = None) -> StreamingQuery:
    """Land per-batch delivery counts per topic (as stored) and publish minute."""
    rows = stream.select("topic", floor_to_seconds("publish_time", 60).alias("minute"))
    return per_batch_partials(rows, ["topic", "minute"], [F.count(F.lit(1)).alias("deliveries")], partials, checkpoint,
                              every)


def topic_minute_report(spark: SparkSession, partials: str) -> DataFrame:
    schema = "topic STRING, minute TIMESTAMP, deliveries BIGINT"
    return landed_results(spark, partials, schema).groupBy("topic", "minute").agg(
        F.sum("deliveries").cast("long").alias("deliveries"))


# Deduplicating and upserting.

def pass_on_once(stream: DataFrame, rows: Callable[[DataFrame], DataFrame], keys: Sequence[str], schema: str,
                 folder: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Land ``rows(batch)`` of each micro-batch, without those whose ``keys`` an earlier batch has landed.

    Rows are stored by the UTC date of their ``publish_time``, on which rows with
    equal keys agree, so the check reads only the dates that occur in the batch.
    """
    spark = stream.sparkSession

    def land(batch: DataFrame, batch_id: int) -> None:
        fresh = found = rows(batch).withColumn("publish_date", utc_date("publish_time"))
        try:
            if batch_id:
                found.persist()
                dates = [r[0] for r in found.select("publish_date").distinct().collect()]
                seen = _landed(spark, folder, schema).where((F.col("batch_id") < batch_id) & F.col("publish_date").isin(dates))
                fresh = found.join(seen.select("publish_date", *keys), ["publish_date", *keys], "left_anti")
            (
                fresh.withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("publish_date", "batch_id")
                .parquet(folder)
            )
        finally:
            found.unpersist()

    return run_until_caught_up(stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint), every=every)


def _landed(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema + ", publish_date DATE, batch_id BIGINT").parquet(folder)


def dedupe_stream(stream: DataFrame, folder: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Pass each published message on once: its earliest delivery in the batch that brings it first."""
    return pass_on_once(stream, dedupe_deliveries, ["topic", "message_id"], BUS_SCHEMA, folder, checkpoint, every)


def deduped_table(spark: SparkSession, folder: str) -> DataFrame:
    return _landed(spark, folder, BUS_SCHEMA).select(*BUS_COLUMNS)


def pass_on_matches(stream: DataFrame, search_terms: DataFrame, folder: str, checkpoint: str,
                    every: str | None = None) -> StreamingQuery:
    """Hand every arriving row to the saved searches it matches, once each however often it is delivered."""
    return pass_on_once(stream, lambda batch: matching_rows(batch, search_terms), ["term_id", "content"], MATCH_SCHEMA,
                        folder, checkpoint, every)


def passed_on_matches(spark: SparkSession, folder: str) -> DataFrame:
    return _landed(spark, folder, MATCH_SCHEMA).select("term_id", "topic", "message_id", "from_user", "text", "publish_time")


def upsert_members(stream: DataFrame, directory: str, checkpoint: str, every: str | None = None,
                   fan: int = 8) -> StreamingQuery:
    """Merge published user records into a directory keyed by name; the latest record wins.

    Each micro-batch lands its winner per name, and winners of several batches
    are merged as time goes on, so a late record never displaces a newer one
    and a crash loses no member.
    """
    return land_results(member_records(stream), lambda batch, _: latest_per_name(batch), latest_per_name,
                        directory, checkpoint, every, fan)


def member_directory(spark: SparkSession, directory: str) -> DataFrame:
    """One row per name: its latest record over all batches."""
    return latest_per_name(landed_results(spark, directory, MEMBER_SCHEMA))


# Scoring.

def _scored(stream: DataFrame, model: SentimentModel) -> DataFrame:
    posts = stream.where(F.col("topic") == POST).select("message_id", "publish_time", decode_utf8("data").alias("text"))
    return model.predict(posts)


def score_posts(stream: DataFrame, model: SentimentModel, table: str, checkpoint: str,
                every: str | None = None) -> StreamingQuery:
    """Score each arriving post with a loaded model and land the scores."""
    scored = _scored(stream, model).select("message_id", "publish_time", "probability", "predicted_label")
    return run_until_caught_up(scored.writeStream.format("parquet").option("checkpointLocation", checkpoint), table, every)


def sentiment_intervals(stream: DataFrame, model: SentimentModel, partials: str, checkpoint: str,
                        every: str | None = None) -> StreamingQuery:
    """Land per-batch counts of predicted labels per 2-second publish interval; posts without text count 0."""
    rows = _scored(stream, model).select(
        floor_to_seconds("publish_time", INTERVAL_SECONDS).alias("interval_start"), "predicted_label")
    return per_batch_partials(rows, ["interval_start", "predicted_label"],
                              [F.count("predicted_label").alias("posts")], partials, checkpoint, every)


def sentiment_interval_report(spark: SparkSession, partials: str) -> DataFrame:
    """Posts per interval and predicted label; an interval without any has one row with a null label and 0."""
    schema = "interval_start TIMESTAMP, predicted_label INT, posts BIGINT"
    landed = landed_results(spark, partials, schema)
    counts = landed.where("posts > 0").groupBy("interval_start", "predicted_label").agg(F.sum("posts").alias("posts"))
    idle = interval_grid(landed).join(counts, "interval_start", "left_anti")
    return counts.unionByName(idle.select(
        "interval_start", F.lit(None).cast("int").alias("predicted_label"), F.lit(0).cast("long").alias("posts")))
