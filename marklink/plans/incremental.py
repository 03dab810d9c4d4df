"""Keeping the seller table current from run to run.

The store is a Parquet log with one partition per run. A run writes one row for
every company it recomputed: the version it used and its seller row, or a deletion
if that version sells nothing. Result and record of what was applied are thus
one write, so a run that stops leaves no trace and the next one does its work.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklink.operators.profiles import TEXT_FIELDS, latest_profiles
from marklink.operators.tokenize import PreparedLexicon, text_tasks
from marklink.plans.sellers import SELLER_COLUMNS, brand_sellers
from marklink.streaming.sink import current_rows, newest_rows, write_changes


def applied_versions(spark: SparkSession, store: str) -> tuple[DataFrame, int]:
    """``id, applied_at`` of the version each company was last computed from, and the next run's number."""
    try:
        log = spark.read.parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "id bigint, applied_at timestamp"), 0
    last = log.agg(F.max("batch")).first()[0]
    return newest_rows(log, ["id"]).select("id", F.col("updated_at").alias("applied_at")), last + 1


def upsert_seller_brands(raw_profiles: DataFrame, views: DataFrame | PreparedLexicon, store: str) -> DataFrame:
    """Merge the companies with a newer version than the stored one into the seller table; return the table.

    ``store`` is a folder that all executors reach; it is created by the first run. Late rows with an older
    ``updated_at`` change nothing, and a repeated run finds nothing to do.
    """
    spark = raw_profiles.sparkSession
    applied, run = applied_versions(spark, store)
    latest = latest_profiles(raw_profiles, text_tasks(raw_profiles, TEXT_FIELDS)).join(applied, "id", "left") \
        .where("applied_at is null or updated_at > applied_at").drop("applied_at")
    sellers = brand_sellers(latest, views).select(*SELLER_COLUMNS)
    changes = latest.select("id", "updated_at").join(sellers.withColumn("_deleted", F.lit(False)), "id", "left") \
        .withColumn("_deleted", F.coalesce("_deleted", F.lit(True)))
    if run == 0 or not latest.isEmpty():
        write_changes(changes, store, run)
    return current_rows(spark, store, ["id"]).select(*SELLER_COLUMNS)
