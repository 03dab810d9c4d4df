"""Text cleaning and clause selection on made-up strings."""

from pyspark.sql import functions as F

from marklink.functions import text as tx
from marklink.operators.recognition import cue_clauses


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.o for r in df.select("i", fn(F.col("s")).alias("o")).orderBy("i").collect()]


def test_strip_brackets(spark):
    got = _apply(spark, tx.strip_brackets, ["a(b(c)d)", "苏州(华为)有限（x）公司【y】", "a(b", "a(b\nc)d", None, "(a）b)"])
    assert got == ["ad)", "苏州有限公司", "a(b", "a(b\nc)d", None, ""]


def test_blank_brackets(spark):
    got = _apply(spark, tx.blank_brackets, ["a(b)c(d)e", "x（y）z（w", "【k】", "p(q\nr)s"])
    assert got == ["a e", "x z（w", "【k】", "p(q\nr)s"]


def test_strip_cue_brackets(spark):
    got = _apply(spark, tx.strip_cue_brackets, [
        "生产（代理格力产品）销售", "a(b(c销售)d)", "(无)【经营许可】", None])
    assert got == ["生产销售", "a(bd)", "(无)", None]


def test_clean_long_text(spark):
    got = _apply(spark, tx.clean_long_text, ["<p>主营</p>", "a<b and c>d", "<b华>x", "&nbsp;(销售)"])
    assert got == ["主营", "ad", "<b华>x", "&nbsp;"]


def test_cue_clauses(spark):
    df = spark.createDataFrame([(1, "销售A；；代理B 经营C、D"), (2, None)], "id long, d string")
    rows = [(r.pos, r.clause) for r in cue_clauses(df, ["id"], "d", ["销售", "代理", "经营"]).orderBy("pos").collect()]
    assert rows == [(1, "销售A"), (3, "代理B"), (4, "经营C、D")]


def test_word_list_from_text_file(spark, scratch_dir):
    import os

    from marklink.sources.dictionaries import load_word_list
    path = os.path.join(scratch_dir, "brands.txt")
    # Made-up list entries for the test, with a blank line, a repeat and a carriage return.
    with open(path, "w", encoding="utf-8") as f:
        f.write("Air Jordan\n\n  格力 \n格力\r\n美的\n")
    rows = load_word_list(spark.read.text(path), "bn").collect()
    assert sorted((r.word, r.tag, r.freq) for r in rows) == [
        ("Air Jordan", "bn", 1000), ("格力", "bn", 1000), ("美的", "bn", 1000)]
