"""Hourly loan-application counts, maintained continuously, late orders included.

Double submissions are dropped with streaming de-duplication on ``order_id``;
orders are counted into one-hour event-time windows of ``apply_time``. The
watermark trails the newest order by ``lateness`` (orders arrive up to three days
after later ones), so windows stay open for late orders and their state is
dropped afterwards. Each micro-batch upserts the windows it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marklink.schemas import LOAN_ORDER
from marklink.streaming.sink import current_rows, write_changes

COUNT_COLUMNS = ["window_start", "orders", "applicants", "amount_cents", "approved"]


def hourly_counts(orders: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Streaming aggregation of distinct orders per hour of ``apply_time``."""
    deduped = (orders.withWatermark("apply_time", lateness)
               .dropDuplicatesWithinWatermark(["order_id"]))
    approved = (F.upper("status") == "APPROVED").cast("long")
    return (deduped.groupBy(F.window("apply_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.collect_set("company").alias("_companies"),
                 F.sum("amount_cents").alias("amount_cents"),
                 F.sum(approved).alias("approved"))
            .select(F.col("w.start").alias("window_start"), "orders",
                    F.size("_companies").cast("long").alias("applicants"), "amount_cents", "approved"))


def start_applicant_stream(spark: SparkSession, source_path: str, sink_path: str,
                           checkpoint_path: str, lateness: str = "4 days",
                           max_files_per_trigger: int | None = None, file_filter: str | None = None,
                           available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(LOAN_ORDER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    counts = hourly_counts(reader.parquet(source_path), lateness)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch.withColumn("_deleted", F.lit(False)), sink_path, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    return current_rows(spark, sink_path, ["window_start"]).select(*COUNT_COLUMNS)
