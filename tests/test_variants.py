"""Options of the recognition, lexicon and table functions that the standard jobs leave at their defaults."""

from uuid import uuid4

from pyspark.sql import functions as F

from marklink.functions import tokens as tk
from marklink.operators.lexicon import lexicon_views
from marklink.sources.dictionaries import load_core_dictionary, load_word_lists
from marklink.sources.tables import save_table
from tests import fixtures as fx

TOKENS = "tokens array<struct<word:string,tag:string>>"


def results(spark, rows, column):
    return [r[0] for r in spark.createDataFrame([(r,) for r in rows], TOKENS).coalesce(1).select(column).collect()]


def test_only_punctuation_excuses_a_single_character(spark):
    rows = [[("格力", "bn"), ("，", "w")], [("格力", "bn"), ("新", "a")], [("托马斯", "nrf"), ("格力", "bn")], [("ABB", "bn"), ("新", "a")]]
    assert results(spark, rows, tk.recognise(F.col("tokens"), "punct_only")) == [["格力"], [], ["格力"], []]
    assert results(spark, rows[2:], tk.recognise(F.col("tokens"))) == [[], ["ABB"]]


def test_words_without_a_brand_tag_may_count(spark):
    rows = [[("空调", "n"), ("格力", "bn")], [("空调", "n"), ("新", "a")]]
    assert results(spark, rows, tk.recognise(F.col("tokens"), require_brand_tag=False)) == [["空调", "格力"], ["新"]]


def test_only_words_with_given_tags_are_trimmed(spark):
    rows = [[("北京", "ns"), ("澜峰", "x"), ("公司", "nis")], [("北京", "ns")]]
    core = F.transform(tk.trim_core(F.col("tokens"), ("ns", "nis")), lambda t: t["word"])
    assert results(spark, rows, core) == [["澜峰"], []]


def test_withheld_words_leave_every_view(spark):
    core, lists = load_core_dictionary(fx.core_dictionary(spark)), load_word_lists(fx.word_list(spark))
    before = {(r.view, r.word) for r in lexicon_views(core, lists).where("tag = 'bn'").collect()}
    word = sorted(w for v, w in before if v == "intro")[0]
    withheld = spark.createDataFrame([(word,)], "word string")
    after = {(r.view, r.word) for r in lexicon_views(core, lists, withheld=withheld).where("tag = 'bn'").collect()}
    assert after == {x for x in before if x[1] != word}


def test_a_saved_table_replaces_the_earlier_one(spark):
    name = f"saved_{uuid4().hex}"
    for n in (5, 3):
        assert save_table(spark.range(n), name, partitions=1) == name
        assert spark.table(name).count() == n
