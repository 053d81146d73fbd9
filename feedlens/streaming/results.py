"""Results of a stream's micro-batches, kept in few folders however long the stream runs.

Each batch lands a small result of its own. When ``fan`` results of one level
have gathered, the batch that completes them merges them into one of the next
level, as a counter carries a digit. After a million batches, readers open a few
dozen folders, and each row has been rewritten once per level.

A one-row list names the folders that count. It is written after the batch's
result, so readers see whole batches only and a retried batch replaces itself.
Folders that were merged are written over later in the same run, after ``fan``
more results of their level; a reader has that long to finish. Folders of
earlier runs are left as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HEAD_SCHEMA = "batches BIGINT, folders ARRAY<STRUCT<level: INT, path: STRING>>"
HEADS = 4


def carry(levels: list[int], fan: int) -> tuple[int, int]:
    """Which results a new one takes in: their number, from the latest back, and the level of the merged result.

    ``levels`` are those of the results that count, in order of landing.
    """
    level, taken = 0, 0
    while levels[max(len(levels) - taken - fan + 1, 0):len(levels) - taken] == [level] * (fan - 1):
        taken += fan - 1
        level += 1
    return taken, level


class LevelledResults:
    """Writes a stream's results into ``folder``; ``merge`` combines the rows of several batches into one result."""

    def __init__(self, spark: SparkSession, folder: str, merge: Callable[[DataFrame], DataFrame], fan: int = 8):
        if fan < 2:
            raise ValueError("fan must be at least 2")
        self.spark, self.folder, self.merge, self.fan = spark, folder, merge, fan
        self.run = uuid.uuid4().hex
        self.written: dict[int, int] = {}
        self._write_head("start", 0, [])

    def _write_head(self, slot: str, batches: int, folders: list[tuple[int, str]]) -> None:
        head = self.spark.createDataFrame([(batches, folders)], HEAD_SCHEMA)
        head.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/heads/{self.run}-{slot}")

    def next_folder(self, level: int) -> str:
        """Where the next result of ``level`` goes; a folder comes round again after twice ``fan`` results."""
        number = self.written[level] = self.written.get(level, -1) + 1
        return f"results/{self.run}/level-{level}-{number % (2 * self.fan)}"

    def land(self, result: DataFrame, batch_id: int) -> None:
        """Add the result of one batch. Landing a batch again replaces its earlier attempt."""
        live = _live_folders(self.spark, self.folder, batch_id)
        taken, level = carry([at for at, _ in live], self.fan)
        kept, merged = live[:len(live) - taken], live[len(live) - taken:]
        if merged:
            earlier = self.spark.read.schema(result.schema).parquet(*(f"{self.folder}/{path}" for _, path in merged))
            result = self.merge(earlier.unionByName(result))
        path = self.next_folder(level)
        result.write.mode("overwrite").parquet(f"{self.folder}/{path}")
        self._write_head(str(batch_id % HEADS), batch_id + 1, [*kept, (level, path)])


def _live_folders(spark: SparkSession, folder: str, batches: int | None = None) -> list[tuple[int, str]]:
    """Level and path of the results that count after the latest batch, or after the first ``batches``."""
    heads = spark.read.schema(HEAD_SCHEMA).option("recursiveFileLookup", True).option("ignoreMissingFiles", True).parquet(
        f"{folder}/heads")
    if batches is not None:
        heads = heads.where(F.col("batches") <= batches)
    newest = heads.agg(F.max_by("folders", "batches")).first()[0]
    return [tuple(entry) for entry in newest or []]


def landed_results(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all results that count; batches may still have to be combined, as ``merge`` does."""
    live = _live_folders(spark, folder)
    if not live:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{folder}/{path}" for _, path in live))


def add_up(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """A merge for counts: all columns other than ``keys`` are summed."""
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in rows.columns if c not in keys))

    return merge
