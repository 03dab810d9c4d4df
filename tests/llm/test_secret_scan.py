from pyspark.sql import functions as F

from marklink.llm import secret_scan


def test_forest_drops_false_findings(spark):
    """All values are hashes made for this test."""
    n = spark.range(120)
    value = F.sha1(F.col("id").cast("string"))
    true = n.select(F.concat(F.lit("some text token = \""), value, F.lit("\" goes on")).alias("text"), F.lit(True).alias("secret"))
    false = n.select(F.concat(F.lit("see the commit "), value, F.lit(" for this")).alias("text"), F.lit(False).alias("secret"))
    rows = true.unionAll(false).withColumn("doc_id", F.xxhash64("text")).withColumn("label", F.lit(0))
    words = secret_scan.common_words(rows)
    found = secret_scan.find_candidates(rows).join(rows.select("doc_id", F.col("secret").alias("is_secret")), "doc_id")
    held_out = F.pmod("doc_id", F.lit(3)) == 0
    model = secret_scan.train(found.where(~held_out), words)
    odd = spark.createDataFrame([(1, None, False, 0), (2, "", False, 0), (3, "plain words", False, 0)], "doc_id long, text string, secret boolean, label int")
    test = rows.where(held_out).select("doc_id", "text", "secret", "label").unionAll(odd)
    hits = {r.doc_id for r in secret_scan.scan_secrets(test, model, words).collect()}
    assert hits == {r.doc_id for r in test.where("secret").collect()} and hits


def test_short_values_are_candidates_where_they_are_announced(spark):
    """Invented credentials."""
    texts = ["login with password=hunter2, then go on", "password: tr0ub4dor!x", 'the token = "abcdefgh"', "api_key=" + "Ab1" * 9, "a short word", "my secret is out"]
    found = secret_scan.find_candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.value) for r in found} == {(0, "hunter2"), (1, "tr0ub4dor!x"), (2, "abcdefgh"), (3, "Ab1" * 9)} and len(found) == 4


def test_without_labels_or_with_one_kind(spark, odd):
    """Invented credentials; also repeated rows and rows without ids."""
    words = secret_scan.common_words(odd)
    rows = spark.createDataFrame([(1, "password=hunter2"), (1, "password=hunter2"), (None, "secret=abcdef7")], "doc_id long, text string")
    labelled = secret_scan.find_candidates(rows)
    count = lambda docs, model: secret_scan.scan_secrets(docs, model, words).count()
    for label, n in ((True, 3), (False, 0), (None, 0)):
        model = secret_scan.train(labelled.withColumn("is_secret", F.lit(label).cast("boolean")), words)
        assert count(rows, model) == n and count(odd, model) == count(odd.limit(0), model) == 0
    assert secret_scan.common_words(odd.limit(0)).count() == 1
