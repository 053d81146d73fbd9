"""Reading the feed's tables, in batch and as streams.

Each table is Parquet under a folder, one ``<name>.parquet`` per table. Scans
go through ``spark.read.parquet`` so column pruning and filter pushdown reach
the files; streams read the same files with an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The landed bus archive: one row per delivery, in arrival order.
BUS_SCHEMA = (
    "message_id BIGINT, topic STRING, data BINARY, attributes MAP<STRING,STRING>, "
    "ordering_key STRING, publish_time TIMESTAMP, received_at TIMESTAMP"
)
BUS_COLUMNS = ["message_id", "topic", "data", "attributes", "ordering_key", "publish_time", "received_at"]

# The archive of a bus stream: its partition columns come last.
ARCHIVE_SCHEMA = BUS_SCHEMA + ", topic_key STRING, publish_date DATE"

# A stream that starts behind a long backlog takes it in batches of about this size.
BATCH_BYTES = 16 << 30

# A table in fewer pieces than this is spread over the cluster before text work.
HANDFUL = 16


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that arrives in a handful of partitions, fewer than the cluster has cores.

    A table stored as one large row group scans as a single task; text work on
    it would then run on one core. Scans in more pieces than ``HANDFUL`` are left
    alone however many cores there are, as moving a large table costs more.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(target, HANDFUL):
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str, spread_out: bool = False) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread(df) if spread_out else df


def read_bus(spark: SparkSession, tables_dir: str, spread_out: bool = True) -> DataFrame:
    return read_table(spark, tables_dir, "bus_messages", spread_out)


def _file_stream(spark: SparkSession, schema: str, max_files_per_trigger: int | None):
    """A reader whose micro-batches are bounded, by a number of files or else by ``BATCH_BYTES``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of files, whether it is a single file or a folder of files.

    Files that land in a table's folder later are picked up.
    """
    # A stream takes a path with a wildcard as a file or a folder; this one matches the table's own name only.
    path = f"{table_path(tables_dir, name)[:-1]}[t]"
    return _file_stream(spark, schema, max_files_per_trigger).parquet(path)


def stream_folder(spark: SparkSession, folder: str, schema: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files (such as a landed topic) read as a stream."""
    return _file_stream(spark, schema, max_files_per_trigger).parquet(folder)


def topic_key(topic: Column) -> Column:
    """``topic`` as a partition value: safe in any path, and never null or empty.

    Partition folders would turn an empty topic into null. The real topic stays
    in its own column; a filter on the key of a topic skips all other folders.
    """
    encoded = F.url_encode(topic)
    named = F.when(F.length(encoded) <= 200, F.concat(F.lit("t."), encoded)).otherwise(F.concat(F.lit("h."), F.sha2(topic, 256)))
    return F.coalesce(named, F.lit("none"))


def read_word_list(spark: SparkSession, df: DataFrame, column: str = "word",
                   limit: int = 100_000) -> list[str] | None:
    """Collect a small word list (stop words) to the driver, or None when it is too large.

    A collected list becomes a literal set inside the plan, so it must stay
    small; a list over ``limit`` distinct words is not collected and callers
    remove its words with a join instead.
    """
    words = df.where(df[column].isNotNull()).select(column).distinct()
    head = words.limit(limit + 1).collect()
    if len(head) > limit:
        return None
    return sorted(r[0] for r in head)
