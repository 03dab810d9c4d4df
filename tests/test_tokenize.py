"""The Spark tokeniser and recogniser against the plain-Python model."""

import re

import pytest
from pyspark.sql import functions as F

from marklink import jobs
from marklink.operators.recognition import stack_texts
from marklink.operators.tokenize import PreparedLexicon, tokenize
from tests import model
from tests.conftest import tables_dir


def _lexicon_dict(df):
    return {r["word"]: r["tag"] for r in df.collect()}


def test_edge_texts(spark):
    # Made-up words and texts for the test.
    lex = spark.createDataFrame(
        [("格力", "bn"), ("格力亚", "bn"), ("空调", "n"), ("Air Jordan", "bn"), ("SPA", "bn"),
         ("和", "cc"), ("亚空", "n"), ("x y z", None)], "word string, tag string")
    texts = ["格力亚空调", "卖Air Jordan和SPACE SPA", "", "１２ab3 é·\t​", "x y zx y z", "a\nb"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    got = {r.id: [(t.word, t.tag) for t in r.tokens]
           for r in tokenize(df, ["id"], "text", lex, prepartitioned=False).collect()}
    tok = model.Tokenizer(_lexicon_dict(lex))
    for i, t in enumerate(texts):
        assert got[i] == tok(t), t
        assert "".join(w for w, _ in got[i]) == t


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_profile_tokens_match_model(spark, sf):
    d = tables_dir(sf)
    inp = jobs.Inputs(spark, d)
    tok = model.Tokenizer(_lexicon_dict(inp.lexicon))
    profiles = {r.id: r for r in inp.profiles.collect()}
    rows = jobs.tokenize_text(spark, d).collect()
    assert rows
    seen = set()
    for r in rows:
        text = getattr(profiles[r.id], r.field)
        expected = tok(text)
        got = [(t.word, t.tag) for t in r.tokens]
        assert got == expected, (r.id, r.field)
        seen.add((r.id, r.field))
    for pid, p in profiles.items():
        for f in ("company_name", "description", "company_intro", "products"):
            assert (getattr(p, f) is not None) == ((pid, f) in seen)


def test_recognition_matches_model(spark):
    d = tables_dir("sf0.001")
    toks = {(r.id, r.field): [(t.word, t.tag) for t in r.tokens] for r in jobs.tokenize_text(spark, d).collect()}
    strict = jobs.recognise_brands(spark, d).collect()
    lenient = {(r.id, r.field): r.brands for r in jobs.recognise_brands_lenient(spark, d).collect()}
    assert any(r.brands for r in strict)
    for r in strict:
        t = toks[(r.id, r.field)]
        assert r.brands == model.recognise(t)
        assert lenient[(r.id, r.field)] == model.recognise(t, "tag_or_word")


def test_partitioning_does_not_change_tokens(spark):
    d = tables_dir("sf0.001")
    inp = jobs.Inputs(spark, d)
    a = sorted((r.id, r.field, str(r.tokens)) for r in inp.profile_tokens.collect())
    stacked = inp.profiles.repartition(7).select("id", F.col("description").alias("text"))
    b = tokenize(stacked, ["id"], "text", inp.lexicon, prepartitioned=False).collect()
    desc = {(i, s) for i, f, s in a if f == "description"}
    assert desc == {(r.id, str(r.tokens)) for r in b}


def test_views_of_a_lexicon_too_large_to_broadcast(spark):
    # Made-up words and texts for the test.
    lex = spark.createDataFrame([("a", "格力", "bn"), ("a", "空调", "n"), ("b", "力空调", "n"), ("b", "格", "q")],
                                "view string, word string, tag string")
    df = spark.createDataFrame([(i, v, "格力空调") for i, v in enumerate("abc")], "id long, view string, text string")
    got = tokenize(df, ["id"], "text", PreparedLexicon(lex, "view", broadcast_limit=0), view_col="view", prepartitioned=False)
    assert {r.view: [(t.word, t.tag) for t in r.tokens] for r in got.collect()} == {
        "a": [("格力", "bn"), ("空调", "n")], "b": [("格", "q"), ("力空调", "n")], "c": [(c, "x") for c in "格力空调"]}


def test_matches_alone_are_the_same_for_large_lexicons(spark):
    from marklink.operators.tokenize import PreparedLexicon, match_candidates
    texts = spark.createDataFrame([(1, "红旗轿车 Acme 红"), (2, "旗"), (3, ""), (4, "Acme")], "id long, t string")
    words = spark.createDataFrame([("红旗", "bn"), ("Acme", "bn"), ("旗", "n"), ("轿车行", "n")], "word string, tag string")
    found = [sorted((r.id, r.p, r.cand, r._lt) for r in match_candidates(
        texts, ["id"], "t", PreparedLexicon(words, broadcast_limit=limit), None, True, only_matches=True).collect()) for limit in (0, 100)]
    assert found[0] == found[1] == [(1, 0, "红旗", "bn"), (1, 1, "旗", "n"), (1, 5, "Acme", "bn"), (2, 0, "旗", "n"), (4, 0, "Acme", "bn")]


def test_texts_are_scanned_in_their_rows(spark):
    """No task sorts or groups the characters of its texts; long texts and lexicons of any size give the same tokens."""
    # Made-up words and texts for the test.
    lex = spark.createDataFrame([("a", "格力", "bn"), ("a", "格力空", "n"), ("a", "空调 2", "n"), ("a", "力", None), ("b", "力空调", "n")],
                                "view string, word string, tag string")
    texts = ["格力空调 2格力空调 22格力", "力空调" * 700 + "格", "", "x", "格力空" * 43 + "é"]
    df = spark.createDataFrame([(i, v, t) for i, t in enumerate(texts) for v in ("a", "b", None)], "id long, view string, text string")
    cut = tokenize(df, ["id"], "text", PreparedLexicon(lex, "view"), view_col="view")
    plan = cut._jdf.queryExecution().optimizedPlan().toString().split("scalar-subquery")[0]
    assert "Window" not in plan and "Join" not in plan
    got = {(r.id, r.view): [(t.word, t.tag) for t in r.tokens] for r in cut.collect()}
    for view in ("a", "b", None):
        tok = model.Tokenizer({r.word: r.tag for r in lex.collect() if r.view == view})
        assert [got[i, view] for i in range(len(texts))] == [tok(t) for t in texts]

    joined = PreparedLexicon(lex, "view")
    joined.tabular = False
    same = tokenize(df.where("view is not null"), ["id"], "text", joined, view_col="view", prepartitioned=False).collect()
    assert {(r.id, r.view): [(t.word, t.tag) for t in r.tokens] for r in same} == {k: t for k, t in got.items() if k[1]}
