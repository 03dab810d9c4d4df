"""An upsert sink for micro-batches on plain Parquet.

Each micro-batch writes the rows it changes, keyed, into its own partition
``batch=<id>`` with dynamic partition overwrite, so a replayed batch replaces
exactly what it wrote before. The current table is the newest row per key
over all batches; a row whose ``_deleted`` flag is set removes its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's keyed changes (with a ``_deleted`` column) idempotently."""
    (changes.withColumn("batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def newest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest change per key, deletions included."""
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("batch")))
    return log.withColumn("_n", newest).where(F.col("_n") == 1).drop("_n")


def current_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest change per key, without deleted keys and without sink columns."""
    latest = newest_rows(spark.read.parquet(path), keys)
    return latest.where(~F.col("_deleted")).drop("_deleted", "batch")
