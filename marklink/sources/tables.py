"""Reading input tables and writing result tables."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklink.schemas import TABLES, check_schema
from marklink.sources.dictionaries import numbered_lines


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def locations(tables_dir: str, **others: str) -> dict[str, str]:
    """Where each input lies: in ``tables_dir``, but for those that ``others`` names.

    A location is the path of a Parquet table, ``catalog:`` and the name of a catalog table, or ``text:`` and a path:
    of the core dictionary's file, or of a folder with a file for each word list, named after it (``place.txt``).
    """
    return {name: table_path(tables_dir, name) for name in TABLES} | others


def open_table(spark: SparkSession, tables: str | Mapping[str, str], name: str) -> DataFrame:
    """One input as it is, from a folder of Parquet tables or from its place in :func:`locations`."""
    where = tables[name] if isinstance(tables, Mapping) else table_path(tables, name)
    kind, _, place = where.partition(":")
    if kind == "catalog":
        return spark.table(place)
    if kind == "text":
        lines = numbered_lines(spark, place)
        return lines.withColumns({"list_name": F.regexp_extract("file", r"([^/]+?)(\.[^./]*)?$", 1), "line_no": F.col("line_no").cast("int")}) \
            if name == "word_list" else lines
    return spark.read.parquet(where)


def read_table(spark: SparkSession, tables_dir: str | Mapping[str, str], name: str,
               columns: list[str] | None = None, not_null: tuple[str, ...] = ()) -> DataFrame:
    """Open one input, check its declared schema, project and filter.

    The projection and the not-null filter reach the Parquet scan as ``ReadSchema``
    and ``PushedFilters``.
    """
    df = open_table(spark, tables_dir, name)
    if name in TABLES:
        check_schema(df, TABLES[name], name)
        declared = TABLES[name]
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                        if f.name in df.columns else F.col(f.name) for f in declared.fields])
    if columns:
        df = df.select(*columns)
    for c in not_null:
        df = df.where(F.col(c).isNotNull())
    return df


def write_table(df: DataFrame, path: str, partitions: int | None = None,
                mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path``, overwriting it.

    ``partitions`` gives the number of output files: ``repartition(n)`` keeps the
    upstream work parallel and only fixes the file count, and ``1`` gives a single
    file. ``None`` keeps the partitioning the plan already has.
    """
    out = df.repartition(partitions) if partitions else df
    out.write.mode(mode).parquet(path)
    return path


def save_table(df: DataFrame, name: str, partitions: int | None = None) -> str:
    """Overwrite a catalog table ``name`` with ``df``."""
    out = df.repartition(partitions) if partitions else df
    out.write.mode("overwrite").saveAsTable(name)
    return name
