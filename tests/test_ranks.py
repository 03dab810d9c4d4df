"""Positions of words in sorted lists."""

from pyspark.sql import functions as F

from marklink.operators.curation import ranked_words


def test_positions_are_exact_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        words = spark.range(100_000).select(
            F.substring(F.sha1(F.col("id").cast("string")), 1, 12).alias("word"), (F.col("id") % 3 == 0).alias("kind"))
        got = ranked_words(words.distinct(), "word", "kind").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    for kind in (True, False):
        own = sorted((r.word, r.position) for r in got if r.kind == kind)
        assert [p for _, p in own] == list(range(1, len(own) + 1))
