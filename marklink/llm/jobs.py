"""The corpus operators as jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklink.llm import compression_quality as compression
from marklink.llm import decontaminate
from marklink.llm import duplicate_lines as lines
from marklink.llm import jaccard_join, licenses
from marklink.llm import near_duplicates as near
from marklink.llm import packing
from marklink.llm import personal_data as personal
from marklink.llm import quality_rules as quality
from marklink.llm import repeated_passages as repeats
from marklink.sources.tables import table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark passages each document holds, and whether they make it contaminated."""
    found = decontaminate.benchmark_overlap(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their three-word shingles."""
    return near.near_duplicates(table(spark, tables_dir, "documents"), size=3, percent=85)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts of the fixed kinds, and all spans."""
    spans = F.col("spans")

    def listed(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind):
        return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s.kind.isin(*personal.BASE_KINDS))
    return personal.personal_data(table(spark, tables_dir, "documents")).select(
        "doc_id", *map(number, personal.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules; those labelled as good are the trusted text."""
    labels = table(spark, tables_dir, "labels")
    return quality.quality_rules(table(spark, tables_dir, "documents"), labels.where("quality = 1"))


def compression_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality; a fifth of the labels is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = table(spark, tables_dir, "documents")
    model = compression.fit(documents, table(spark, tables_dir, "labels").where(~held_out))
    return compression.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has, and which of them nearly repeat an earlier line of the corpus."""
    marked = lines.mark_similar_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return marked.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
                         F.size("removed_lines").cast("long").alias("n_removed"), "removed_lines")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each license notice in a document: the license, how much of its notice is there, and where."""
    found = licenses.find_licenses(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.inline("licenses"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in passages of 200 bytes or more that occur elsewhere, too."""
    found = repeats.repeated_passages(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents connected by shared five-word shingles, without missing a similar pair."""
    return jaccard_join.jaccard_groups(table(spark, tables_dir, "documents"), size=5, percent=80)
