"""Joins with a side that is sent to every task only if it has been measured to be small."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklink.session import checkpoint_dir

#: Rows of a few hundred bytes at most that may be sent to every task; more are joined by shuffle.
BROADCAST_ROWS = 500_000


def sized(df: DataFrame, rows: int = BROADCAST_ROWS, weight: str = "1") -> DataFrame:
    """``df``, computed once, and marked for broadcast if it has at most ``rows`` rows.

    ``weight`` is an SQL expression for how many rows a row counts as, for rows that hold lists.
    """
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if (df.agg(F.expr(f"sum({weight})")).first()[0] or 0) <= rows else df


def stored(df: DataFrame) -> DataFrame:
    """``df``, written to a new table in the checkpoint folder and read from there.

    Unlike a checkpoint, the table doesn't hand on what the optimiser knows about its columns; in a long chain of
    joins on computed columns, that knowledge grows until planning takes longer than the work.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/stored-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` whose ``doc_id`` isn't among ``ids``; those without an id stay."""
    return documents.join(sized(ids.select("doc_id").distinct()), "doc_id", "left_anti").select(documents.columns)
