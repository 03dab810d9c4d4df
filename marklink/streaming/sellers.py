"""Keep each company's sold brands current as profile versions stream in.

A streaming aggregation keeps, in Spark's checkpointed state store, the newest
version of every company id (``max_by`` on ``updated_at``), so a version that
arrives after a newer one never wins. In update mode each micro-batch hands the
ids it touched, with their newest version, to the seller job; their seller rows
(or deletions, when the newest version yields no brand) are upserted into the
sink. For very many companies, use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marklink.operators.tokenize import PreparedLexicon
from marklink.plans.sellers import SELLER_COLUMNS, brand_sellers
from marklink.schemas import COMPANY_PROFILE
from marklink.streaming.sink import current_rows, write_changes

OTHER_COLUMNS = [f.name for f in COMPANY_PROFILE.fields if f.name != "id"]


def newest_versions(profiles: DataFrame) -> DataFrame:
    """Streaming aggregation: the newest version per id seen so far."""
    newest = F.max_by(F.struct(*OTHER_COLUMNS), F.col("updated_at")).alias("v")
    return (profiles.where(F.col("id").isNotNull()).groupBy("id").agg(newest)
            .select("id", *[F.col("v." + c).alias(c) for c in OTHER_COLUMNS]))


def seller_changes(versions: DataFrame, views: PreparedLexicon) -> DataFrame:
    """Seller rows of the touched ids, plus a deletion for ids whose newest version sells nothing."""
    sellers = brand_sellers(versions, views)
    ids = versions.select("id").distinct()
    rows = ids.join(sellers, "id", "left")
    return rows.select(*SELLER_COLUMNS, F.col("sell_brands").isNull().alias("_deleted"))


def start_seller_stream(spark: SparkSession, source_path: str, views: PreparedLexicon,
                        sink_path: str, checkpoint_path: str,
                        max_files_per_trigger: int | None = None, file_filter: str | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream from Parquet profile files at ``source_path``."""
    reader = spark.readStream.schema(COMPANY_PROFILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    stream = newest_versions(reader.parquet(source_path))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_changes(seller_changes(batch, views), sink_path, batch_id)

    writer = (stream.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_sellers(spark: SparkSession, sink_path: str) -> DataFrame:
    """The seller table as the sink holds it now."""
    return current_rows(spark, sink_path, ["id"]).select(*SELLER_COLUMNS)
