"""Every operator on empty tables, null ids and repeated rows."""

import pytest
from pyspark.sql import functions as F

from marklink.llm import (compression_quality, decontaminate, duplicate_lines, licenses, near_duplicates, packing,
                          personal_data, quality_rules, repeated_passages)

BENCHMARK = "item_id long, text string"


def operators(spark):
    nothing = spark.createDataFrame([], BENCHMARK)
    model = compression_quality.CompressionModel(b" ", b" ", (0.0, 0.0, 1.0))
    return {
        "quality": lambda d: quality_rules.quality_rules(d, d.where("doc_id = 0")),
        "near": near_duplicates.near_duplicates,
        "compression": lambda d: compression_quality.score_quality(d, model),
        "benchmark": lambda d: decontaminate.benchmark_overlap(d, nothing),
        "personal": personal_data.personal_data,
        "repeats": repeated_passages.repeated_passages,
        "lines": duplicate_lines.mark_similar_lines,
        "licenses": licenses.find_licenses,
        "packing": lambda d: packing.pack_documents(d).where("start = 0"),
    }


@pytest.mark.parametrize("name", ["quality", "near", "compression", "benchmark", "personal", "repeats", "lines", "licenses", "packing"])
def test_one_row_for_each_document_row(spark, odd, name):
    run = operators(spark)[name]
    unnamed = odd.where("doc_id < 6").withColumn("doc_id", F.lit(None).cast("long"))
    rows = odd.unionAll(odd.where("doc_id in (0, 3, 5)")).unionAll(unnamed)
    assert run(rows).count() == rows.count()
    assert run(odd.limit(0)).count() == 0
