"""Where jobs write their tables, models and checkpoints.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the folder set with ``setCheckpointDir``, or else
the warehouse), so written results and stream checkpoints survive the loss of
any executor. Each run takes a fresh sub-folder, so reruns never mix their
output.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return root.rstrip("/") + "/feedlens"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written to ``path`` in full or in part."""
    try:
        spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True


def write_checked(df: DataFrame, path: str, passed: Column, partition_by: list[str] | None = None) -> str:
    """Write checked rows in one pass, split by outcome: ``status=valid`` and ``status=quarantine``.

    Each outcome is its own Parquet folder under ``path``; writing both from one
    pass reads the input once. Returns ``path``.
    """
    status = F.when(passed, F.lit("valid")).otherwise(F.lit("quarantine")).alias("status")
    df.select("*", status).write.mode("overwrite").partitionBy("status", *(partition_by or [])).parquet(path)
    return path


def read_checked(spark: SparkSession, path: str, schema, status: str) -> DataFrame:
    """One outcome of ``write_checked``; empty when no row had that outcome."""
    return spark.read.schema(schema).parquet(path).where(F.col("status") == status).drop("status")
