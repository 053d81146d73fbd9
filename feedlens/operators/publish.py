"""Publishing feed records as envelopes.

``publish`` appends envelopes to a bus kept as Parquet partitioned by topic:
every row lands in the folder of its own topic, written in parallel by the
executors, so a batch mixing users, posts and messages is routed row by row.
``publish_batched`` sends envelopes through a caller-supplied transport from
the executors, in bounded requests that each carry one topic, and reports
what went out.
"""

from __future__ import annotations

import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.envelope import encode_messages, encode_posts, encode_users
from feedlens.plans.workspace import run_dir, table_exists, write_table
from feedlens.sources import files as files_module
from feedlens.sources import transport as transport_module
from feedlens.sources.transport import MAX_BYTES_PER_REQUEST, MAX_MESSAGES_PER_REQUEST

# The transport code runs inside tasks; ship it by value so workers need no install.
cloudpickle.register_pickle_by_value(transport_module)
cloudpickle.register_pickle_by_value(files_module)

REPORT_SCHEMA = "topic STRING, messages BIGINT, payload_bytes BIGINT, requests BIGINT"


def feed_envelopes(members: DataFrame, posts: DataFrame, messages: DataFrame) -> DataFrame:
    """Users, posts and direct messages as envelopes of their own topics (null payloads left out)."""
    return encode_users(members).unionByName(encode_posts(posts)).unionByName(encode_messages(messages))


def unpublishable(members: DataFrame, posts: DataFrame, messages: DataFrame) -> DataFrame:
    """Input rows that cannot be published because their payload is null."""
    return (
        members.where(F.col("name").isNull()).select(F.lit("user").alias("topic"), F.col("member_id").alias("id"))
        .unionByName(posts.where(F.col("text").isNull()).select(F.lit("post").alias("topic"), F.col("post_id").alias("id")))
        .unionByName(messages.where(F.col("text").isNull()).select(F.lit("message").alias("topic"), F.col("dm_id").alias("id")))
        .withColumn("reason", F.lit("null_payload"))
    )


def publish(envelopes: DataFrame, bus: str, publish_id: str | None = None) -> None:
    """Append envelopes to the bus folder, partitioned by topic. Empty input writes no data.

    ``publish_id`` names this publish, and its files lie in partitions of that
    name. Repeating a publish that has finished adds nothing; repeating one that
    was interrupted replaces what it had written. Without an id, every call is
    a publish of its own.
    """
    publish_id = publish_id or uuid.uuid4().hex
    spark, finished = envelopes.sparkSession, f"{bus}/_published/{publish_id}"
    if table_exists(spark, finished):
        return
    (envelopes.withColumn("publish_id", F.lit(publish_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic", "publish_id").parquet(bus))
    write_table(spark.range(1), finished)


def publish_batched(envelopes: DataFrame, transport, max_messages: int = MAX_MESSAGES_PER_REQUEST,
                    max_bytes: int = MAX_BYTES_PER_REQUEST) -> DataFrame:
    """Send envelopes through ``transport`` from the executors and report per topic what was sent.

    Each task buffers its rows per topic and sends a request whenever the next
    message would pass ``max_messages`` or ``max_bytes``; no request is ever
    empty or mixes topics. The report has one row per topic that received
    messages: messages, payload_bytes and requests. It counts one attempt of
    each task. If the transport can stage requests, only these attempts are
    delivered; else a retried task sends its messages again.
    """
    if max_messages < 1 or max_bytes < 1:
        raise ValueError("request bounds must be positive")
    spark = envelopes.sparkSession
    manifest = run_dir(spark, "publish_batched") + "/sent.json"
    writer = transport_module.RequestWriter(transport, max_messages, max_bytes, manifest)
    spark.dataSource.register(transport_module.request_sink(writer))
    envelopes.select("topic", "data", "attributes").write.format("feed_requests").mode("append").save()
    sent = spark.read.schema("attempt STRING, " + REPORT_SCHEMA).json(manifest)

    def deliver(batches):
        for batch in batches:
            for attempt in batch["attempt"]:
                transport.deliver(attempt)
            yield batch

    if hasattr(transport, "deliver"):
        attempts = sent.select("attempt").distinct().repartition(spark.sparkContext.defaultParallelism)
        attempts.mapInPandas(deliver, "attempt STRING").count()
    return sent.groupBy("topic").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("messages", "payload_bytes", "requests")])
